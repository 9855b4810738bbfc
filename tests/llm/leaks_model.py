"""Brute-force reference for benchmark leak detection that checks every window at every position."""

from __future__ import annotations

import re
from collections import defaultdict

from boxsieve.llm.templates import WordLists

WORD_LISTS = WordLists()


def tokenize(text):
    return re.findall(r"[^\W\d_]+|[0-9]+(?:[.,][0-9]+)*|[$%]", text or "")


def slot_of(word):
    if word[0].isdigit() or word in WORD_LISTS.numbers:
        return "<number>"
    return (
        "<unit>"
        if word in WORD_LISTS.units
        else "<pronoun>" if word in WORD_LISTS.pronouns else word
    )


def parse_item(text):
    """Return a benchmark item's lower-cased words and its template with slot placeholders."""
    tokens = tokenize(text)
    words = tuple(token.lower() for token in tokens)
    template = [*map(slot_of, words)]
    for pos in range(len(words) <= 8, len(words)):
        if (
            tokens[pos]
            != words[pos]
            == template[pos]
            not in WORD_LISTS.sentence_openers
        ):
            template[pos] = "<name>"
    return words, tuple(template)


def build_window_index(words, template, force_literal):
    """Map each distinct window, keyed by ``(is_literal, tokens)``, to its start positions."""
    width = min(len(words), 8)
    positions = defaultdict(list)
    for pos in range(len(words) - width + 1):
        tokens = template[pos : pos + width]
        has_anchor = any("<name>" not in tokens[i : i + 2] for i in range(width - 1))
        if (
            force_literal
            or not has_anchor
            or sum(token[0] != "<" for token in tokens) < 4
        ):
            positions[True, words[pos : pos + width]].append(pos)
        else:
            positions[False, tokens].append(pos)
    return positions


def find_passages(doc_words, windows):
    """Group window matches into passages, each a list of ``(item_pos, doc_pos, width)``.

    The first passage holds the matches of the literal windows.
    """
    literal_matches = []
    template_matches = []
    doc_slots = [*map(slot_of, doc_words)]
    for (is_literal, tokens), positions in windows.items():
        doc_tokens, width = doc_words if is_literal else doc_slots, len(tokens)
        starts = [
            start
            for start in range(len(doc_words) - width + 1)
            if all(
                token in ("<name>", doc_tokens[start + i])
                for i, token in enumerate(tokens)
            )
        ]
        if is_literal:
            literal_matches += [
                (pos, start, width) for pos, start in zip(positions, starts)
            ]
        else:
            template_matches += [
                (positions[n % len(positions)], start, width)
                for n, start in enumerate(starts)
            ]
    passages, prev_offset = [literal_matches], None
    for pos, start, width in sorted(
        template_matches, key=lambda match: match[1] - match[0]
    ):
        if prev_offset is None or start - pos - prev_offset > width:
            passages.append([])
        passages[-1].append((pos, start, width))
        prev_offset = start - pos
    return passages


def measure_leak(doc_words, item_words, template, windows, common_positions):
    """Return the overlap metrics if the document leaks the item, otherwise None."""
    accepted_windows, min_consistency = [], 1.0
    for passage in find_passages(doc_words, windows):
        aligned_windows = [
            [(pos + i, doc_words[start + i]) for i in range(width)]
            for pos, start, width in passage
        ]
        pairs = {pair for window in aligned_windows for pair in window}
        bindings = {
            (item_words[pos], word) for pos, word in pairs if template[pos] == "<name>"
        }
        unit_pairs = (
            (item_words[pos], word) for pos, word in pairs if template[pos] == "<unit>"
        )
        bindings |= {
            (item_unit.rstrip("s"), doc_unit.rstrip("s"))
            for item_unit, doc_unit in unit_pairs
        }
        n_conflicts = len(bindings) - min(
            (len(set(side)) for side in zip(*bindings)), default=0
        )
        n_slots = len({pos for pos, _ in pairs if template[pos][0] == "<"})
        consistency = max(1 - n_conflicts / max(n_slots, 1), 0.0)
        min_consistency = min(min_consistency, consistency)
        accepted_windows += [
            w
            for w in aligned_windows
            if consistency >= 0.8 or all(item_words[pos] == word for pos, word in w)
        ]
    accepted_pairs = {pair for window in accepted_windows for pair in window}
    matched = {pos for pos, _ in accepted_pairs}
    verbatim = {pos for pos, word in accepted_pairs if item_words[pos] == word}
    confirmed = verbatim | {pos for pos in matched if template[pos] != "<name>"}
    n_evidence = len(confirmed - common_positions)
    n_words = len(item_words)
    has_all_windows = len({window[0][0] for window in accepted_windows}) == max(
        n_words - 7, 1
    )
    is_full_match = has_all_windows and (
        len(verbatim) == n_words or confirmed != verbatim
    )
    if is_full_match or n_evidence >= min(
        13, max(4, (n_words - len(common_positions)) / 2)
    ):
        return (
            len(matched),
            n_evidence,
            len(matched) / n_words,
            min_consistency,
            matched != verbatim,
        )
    return None


def find_leaks(documents, items):
    parsed_items = [
        (id_, *parse_item(text)) for id_, text in items if len(tokenize(text)) >= 4
    ]
    template_groups = defaultdict(dict)
    items_by_window = defaultdict(set)
    patterns = []
    for id_, words, template in sorted(parsed_items, reverse=True):
        template_groups[template][words] = id_
    for id_, words, template in parsed_items:
        group = template_groups[template]
        for force_literal in {False, len(group) > 3}:
            windows = build_window_index(words, template, force_literal)
            for window in windows:
                items_by_window[window].add(words)
            if force_literal or len(group) <= 3 or words == min(group, key=group.get):
                patterns.append((id_, words, template, windows))

    best_metrics = {}
    for item_id, words, template, windows in patterns:
        common_starts = (
            pos
            for window in windows
            if len(items_by_window[window]) > 3
            for pos in windows[window]
        )
        common_positions = {
            pos + i for pos in common_starts for i in range(min(len(words), 8))
        }
        for doc_id, text in documents:
            if metrics := measure_leak(
                tokenize(text.lower()), words, template, windows, common_positions
            ):
                best_metrics[doc_id, item_id] = max(
                    metrics, best_metrics.get((doc_id, item_id), metrics)
                )
    return [(*pair, *metrics) for pair, metrics in best_metrics.items()]
