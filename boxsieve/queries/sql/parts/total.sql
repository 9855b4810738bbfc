-- uses: objects
SELECT greatest(count(*), 1)::DOUBLE AS n FROM objects
