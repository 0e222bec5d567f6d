"""DataFrame -> DataFrame steps. None of them performs I/O or collects data."""

from envmart.operators.aggregates import latest_by, mean_by, order_by_time, period_rollup, top_k_per_group
from envmart.operators.filters import (
    drop_incomplete,
    exclude_rollup_codes,
    non_empty,
    null_sentinels,
    require_time,
    trailing_days,
)
from envmart.operators.joins import (
    attach_district,
    attach_iso,
    attach_plant,
    new_rows,
    plant_dimension,
)
from envmart.operators.merge import first_batch_rows, latest_batch, union_batches

__all__ = [
    "attach_district",
    "attach_iso",
    "attach_plant",
    "drop_incomplete",
    "exclude_rollup_codes",
    "first_batch_rows",
    "latest_batch",
    "latest_by",
    "mean_by",
    "new_rows",
    "non_empty",
    "null_sentinels",
    "order_by_time",
    "period_rollup",
    "plant_dimension",
    "require_time",
    "top_k_per_group",
    "trailing_days",
    "union_batches",
]
