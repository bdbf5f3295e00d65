"""Shoe sales use case: cleaning, profiling and segmenting the sales ledger.

Columns keep the export's Spanish names: ``codigo`` (product), ``marca`` (brand), ``almacen`` (warehouse),
``boleta`` (receipt), ``cliente`` (client), ``pares`` (pairs), ``total_cajas`` (boxes) and ``pago`` (payment).
"""

from tallyhouse.plans.sales.features import (
    client_ordinal_code,
    ledger_capped_encoding,
    ledger_category_index,
    ledger_feature_vectors,
    ledger_random_split,
    ledger_unseen_categories,
)
from tallyhouse.plans.sales.ledger import (
    ledger_rejected_lines,
    load_ledger_files,
    run_ledger_cleaning,
)
from tallyhouse.plans.sales.profile import (
    client_purchase_profile,
    ledger_approx_cardinality,
    ledger_frequent_values,
    ledger_preview,
    ledger_profile,
    top_ledger_lines,
    top_products_per_warehouse,
)
from tallyhouse.plans.sales.segments import (
    client_segments,
    ledger_capped_segmentation,
    ledger_grouping_silhouette,
    ledger_kmeans_warm_start,
    ledger_segment_profiles,
    run_ledger_segmentation,
)

__all__ = [
    "client_ordinal_code",
    "client_purchase_profile",
    "client_segments",
    "ledger_approx_cardinality",
    "ledger_capped_encoding",
    "ledger_capped_segmentation",
    "ledger_category_index",
    "ledger_feature_vectors",
    "ledger_frequent_values",
    "ledger_grouping_silhouette",
    "ledger_kmeans_warm_start",
    "ledger_preview",
    "ledger_profile",
    "ledger_random_split",
    "ledger_rejected_lines",
    "ledger_segment_profiles",
    "ledger_unseen_categories",
    "load_ledger_files",
    "run_ledger_cleaning",
    "run_ledger_segmentation",
    "top_ledger_lines",
    "top_products_per_warehouse",
]
