"""Generic DataFrame operators that the catalog queries are composed from."""

from cinelytics.operators.aggregates import (
    bracketed,
    collect_global,
    collect_ordered,
    collect_per_group,
    collect_sorted,
    concat_bracketed,
    count_by_key,
    count_distinct_keys,
    exact_mean,
    group_count_mean,
    group_mean,
    join_values,
)
from cinelytics.operators.layout import log_partitions, partition_spread, repartition_table, spread_by
from cinelytics.operators.ranking import (
    bucket_end,
    bucket_of_position,
    equal_count_buckets,
    first_n_per_group,
    global_positions,
    histogram_offsets,
    rank_from_histogram,
    top_k,
)
from cinelytics.operators.relational import (
    BROADCAST_ROW_BOUND,
    anti_join,
    bounded_broadcast,
    contains_any,
    distinct_by_key,
    explode_list,
    filter_array_contains,
    filter_contains_any,
    filter_not_contains,
    filter_not_null,
    project_columns,
    semi_join,
    union_all,
)
from cinelytics.operators.sampling import sample_capped, sample_condition, sample_seeded, sample_threshold

__all__ = [
    "BROADCAST_ROW_BOUND",
    "anti_join",
    "bounded_broadcast",
    "bracketed",
    "bucket_end",
    "bucket_of_position",
    "collect_global",
    "collect_ordered",
    "collect_per_group",
    "collect_sorted",
    "concat_bracketed",
    "contains_any",
    "count_by_key",
    "count_distinct_keys",
    "distinct_by_key",
    "equal_count_buckets",
    "exact_mean",
    "explode_list",
    "filter_array_contains",
    "filter_contains_any",
    "filter_not_contains",
    "filter_not_null",
    "first_n_per_group",
    "global_positions",
    "group_count_mean",
    "group_mean",
    "histogram_offsets",
    "join_values",
    "log_partitions",
    "partition_spread",
    "project_columns",
    "rank_from_histogram",
    "repartition_table",
    "sample_capped",
    "sample_condition",
    "sample_seeded",
    "sample_threshold",
    "semi_join",
    "spread_by",
    "top_k",
    "union_all",
]
