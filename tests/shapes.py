"""Expected result schema for each query. An asterisk marks a primary key column."""

from __future__ import annotations

RESULT_SCHEMAS = {
    "append_feature": "*object_id bigint, label int, feature_ids string, mask string",
    "approx_boundary_information": """*subset_name string, dependency_estimate double,
        information_estimate double, n_sampled bigint""",
    "approx_feature_profile": """*feature_id bigint, n_rows bigint, lo double, hi double,
        approx_objects bigint, approx_values bigint""",
    "approx_feature_relevance": "*feature_id bigint, estimate double, n_sampled bigint",
    "approx_trimmed_intervals": """*feature_id bigint, *label string, n_values bigint,
        lo double, hi double, trimmed_lo double, trimmed_hi double""",
    "arrival_order_study": """*arrival_order string, selected string, n_selected bigint,
        dependency double, n_passed bigint""",
    "audit_input_files": """*folder string, *file_name string, kind string, n_lines bigint,
        n_short bigint, n_no_id bigint, n_bad_value bigint, n_bad_label bigint, n_good bigint""",
    "boundary_information": "*subset_name string, n_boundary bigint, information double",
    "boundary_region": "*object_id bigint, label int, mask string, n_classes bigint",
    "candidate_gain": """*subset_name string, *feature_id bigint, dependency double,
        n_gained bigint, gain double""",
    "center_distances": "*object_id bigint, *center_label int, dist2 double",
    "class_approximations": """*subset_name string, *label int, n_objects bigint,
        n_certain bigint, n_possible bigint, certainty double""",
    "class_centers": "*feature_id bigint, *label int, n_values bigint, center double",
    "class_confusion": "*label int, *other_label int, n_confused bigint, share double",
    "class_index": "*label int, class_index int, n_objects bigint",
    "class_intervals": "*feature_id bigint, *label int, lo double, hi double",
    "class_membership": "*object_id bigint, label int, membership double",
    "class_rules": """*label int, *step int, feature_id bigint, lo double, hi double,
        n_covered bigint, confidence double""",
    "classifier_on_selection": "*row_id bigint, label string, n_features bigint, predicted string",
    "core_features": """*feature_id bigint, n_lost bigint, significance double, is_core boolean,
        is_selected boolean""",
    "dataset_shape": "n_objects bigint, n_features bigint, n_classes bigint, n_values bigint",
    "decision_trace": """*feature_id bigint, relevance double, threshold double, action string,
        kept boolean, removed string, dependency double, n_selected bigint""",
    "dependency_curve": "*feature_id bigint, n_positive bigint, n_new bigint, dependency double",
    "drop_features": "*object_id bigint, label int, feature_ids string, mask string",
    "duel_boundary": """*trial_id bigint, candidate_score double, incumbent_score double,
        kept_id bigint""",
    "duel_saturated": """*trial_id bigint, candidate_score double, incumbent_score double,
        kept_id bigint""",
    "eliminate_redundancy": "*trial_id bigint, action string, selected string, dependency double",
    "equivalent_probes": "*probe_id bigint, group_id bigint, group_size bigint",
    "export_feature_folders": """*folder string, *class_code int, label string, n_lines bigint,
        lo double, hi double""",
    "feature_ranking": """*feature_id bigint, relevance double, information double,
        score double, score_rank bigint""",
    "feature_relevance": "*feature_id bigint, n_positive bigint, relevance double",
    "feature_significance": """*subset_name string, *feature_id bigint, n_lost bigint,
        significance double""",
    "features_from_matrix": "*object_id bigint, *feature_id bigint, value double, label string",
    "greedy_forward_selection": """*feature_id bigint, step int, n_positive bigint,
        dependency double""",
    "hypercuboid_masks": "*object_id bigint, *feature_id bigint, mask string, n_classes bigint",
    "largest_redundant_subset": """*trial_id bigint, n_largest bigint, redundant string,
        n_greedy bigint""",
    "load_feature_store": """*object_id bigint, *feature_id bigint, value double, label int,
        first_arrived_at timestamp_ntz""",
    "nearest_center_validation": """*fold int, *feature_set string, n_features bigint,
        n_test bigint, n_correct bigint, accuracy double""",
    "neighbor_validation": """*row_id bigint, label string, neighbor_id bigint,
        neighbor_label string, dist2 double""",
    "pair_dependency": """*feature_a bigint, *feature_b bigint, n_positive bigint,
        n_joint_only bigint, dependency double""",
    "positive_region": "*object_id bigint, label int",
    "probe_decision_trace": """*probe_id bigint, relevance double, threshold double,
        action string, kept boolean, removed string, dependency double, n_selected bigint""",
    "probe_permutation_test": """*probe_id bigint, n_positive bigint, p_value double,
        false_discovery_rate double""",
    "prune_subsets": "*subset_name string, selected string, n_removed bigint, dependency double",
    "range_outliers": """*feature_id bigint, *label string, *side string, edge double,
        n_at_edge bigint, row_id bigint, next_value double, n_freed bigint""",
    "read_class_labels": "object_id string, label int",
    "read_feature_column": "object_id string, feature_id bigint, value double, label int",
    "read_feature_dirs": "object_id string, feature_id bigint, value double, label int",
    "read_sparse_lines": "*line_id bigint, *feature_id bigint, value double, label int",
    "redundant_subset": "*trial_id bigint, redundant string, n_redundant bigint",
    "relevance_filter": """*subset_name string, *feature_id bigint, relevance double,
        threshold double""",
    "restart_seed_study": """*restarts int, *seed int, selected string, n_selected bigint,
        dependency double, n_evicted bigint""",
    "select_embedding_dimensions": "*feature_id bigint, relevance double, dependency double",
    "select_features": "*feature_id bigint, relevance double, dependency double",
    "select_features_stream": """*feature_id bigint, relevance double, threshold double,
        action string, kept boolean, removed string, dependency double, n_selected bigint""",
    "select_from_folders": "*feature_id bigint, relevance double, dependency double",
    "select_from_matrix": "*feature_id bigint, relevance double, dependency double",
    "select_from_probes": "*probe_id bigint, relevance double, dependency double",
    "select_from_sparse": "*feature_id bigint, relevance double, dependency double",
    "select_from_vectors": "*feature_id bigint, relevance double, dependency double",
    "select_generated_features": """*feature_id bigint, expression string, relevance double,
        dependency double""",
    "select_on_sample": """n_sampled bigint, selected string, sample_dependency double,
        full_dependency double""",
    "select_one_vs_rest": "*label string, n_objects bigint, selected string, dependency double",
    "select_per_site": """*site_id bigint, n_objects bigint, n_classes bigint, selected string,
        dependency double""",
    "selected_features": "*feature_id bigint",
    "selection_correlations": """*feature_id bigint, *selected_id bigint, is_selected boolean,
        n_objects bigint, correlation double""",
    "selection_report": """n_objects bigint, n_rows bigint, n_values bigint, n_repeated bigint,
        n_left_out bigint, n_decided bigint, n_irrelevant bigint, n_selected bigint,
        dependency double""",
    "selection_stability": "*feature_id bigint, n_folds int, in_full boolean",
    "site_drift_check": """*site_id bigint, n_objects bigint, n_certain bigint,
        n_ambiguous bigint, n_wrong bigint, n_unfit bigint, drift double""",
    "sparse_feature_relevance": """*feature_id bigint, n_nonzero bigint, n_positive bigint,
        relevance double""",
    "stream_assign_classes": "*row_id bigint, n_fit bigint, predicted string",
    "stream_class_statistics": """*feature_id bigint, *label int, n_values bigint, lo double,
        hi double, center double""",
    "stream_feature_readiness": """*feature_id bigint, n_received bigint, n_late bigint,
        completed_at timestamp_ntz, waiting_for bigint""",
    "stream_folder_ingest": """*feature_id bigint, *label int, n_lines bigint, n_objects bigint,
        lo double, hi double""",
    "stream_folder_selection": "*feature_id bigint, relevance double, dependency double",
    "stream_probe_scores": "*probe_id bigint, relevance double, information double",
    "stream_probe_selection": """*probe_id bigint, action string, kept boolean,
        dependency double, n_selected bigint, in_final boolean""",
    "subset_dependency": "*subset_name string, n_positive bigint, dependency double",
    "subset_masks": "*object_id bigint, mask string",
    "top_probes": """*probe_id bigint, probe_name string, n_positive bigint, relevance double,
        place int""",
    "update_selection": """*run_date date, n_new bigint, selected string, dependency double,
        threshold double""",
    "validate_feature_cells": """*feature_id bigint, n_rows bigint, n_unknown bigint,
        n_wrong_label bigint, n_bad_value bigint, n_conflicting bigint, n_repeated bigint,
        n_values bigint, n_missing bigint""",
    "validate_labels": "*object_id bigint, problem string, n_label_rows bigint, n_cell_rows bigint",
    "write_reduced_dataset": "*row_id bigint, *feature_id bigint, value double, label string",
}


def validate_and_collect_rows(name: str, df) -> list[tuple]:
    """Validate a query result's schema and key uniqueness, then return its rows."""
    columns = [column.split() for column in RESULT_SCHEMAS[name].split(",")]
    assert df.dtypes == [(column.lstrip("*"), dtype) for column, dtype in columns]
    values = df.toArrow().to_pydict()
    keys = list(
        zip(*(values[column[1:]] for column, _ in columns if column.startswith("*")))
    )
    assert len(keys) == len(set(keys))
    return list(zip(*values.values()))
