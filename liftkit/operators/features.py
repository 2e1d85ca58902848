"""Per-client features built from card holders and purchase lines.

The feature set is described as data (``FAMILIES``) and generated.  Each
family is a first-level value per group of purchase lines (a transaction, or a
client's store), summarised per client by mean, maximum, minimum and sample
standard deviation, over all history and over a recent window that starts at a
cutoff.  Recent columns carry the prefix ``last_``.

Plan shape
----------
Three grains replace one grouping per feature:

* transaction grain ``(client, transaction)``: the seven per-transaction means,
  the quantity sum and the line counts, for both windows at once through
  conditional aggregates;
* basket grain ``(client, transaction, product)``: de-duplicates products so
  that distinct products per transaction is a plain count;
* shelf grain ``(client, product, store)``: feeds both distinct products per
  store and lines per product (the favourite product count).

Every shuffle is preceded by Spark's partial (map-side) aggregation, so a hot
client (a staff card) or a hot product (the carrier bag) reaches the reducer
as one partial row per map task rather than as all of its lines.  The number
of shuffles is fixed by the three grains and does not grow with the number of
measures.  The client-grain results are left-joined to the card holders, so
lines of unknown clients drop out and clients without purchases keep NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftkit.functions.expressions import (
    DEFAULT_CUTOFF,
    clean_double,
    count_where,
    epoch_seconds,
    finish_stat,
    in_window,
    indicator,
    ntz_literal,
)

CLIENT = "client_id"
TXN = "transaction_id"
PRODUCT = "product_id"
STORE = "store_id"
TIME = "transaction_datetime"


@dataclass(frozen=True)
class Family:
    """One statistic family: a value per group, summarised per client."""

    name: str
    grain: str  # "transaction" or "store"
    kind: str  # "mean", "sum" or "distinct"
    column: str
    log_scale: bool


# The ten families in feature-table order.
FAMILIES: tuple[Family, ...] = (
    Family("purch_sum", "transaction", "mean", "purchase_sum", True),
    Family("product_uni", "store", "distinct", PRODUCT, True),
    Family("product_quant", "transaction", "sum", "product_quantity", True),
    Family("reg_rec", "transaction", "mean", "regular_points_received", False),
    Family("exp_rec", "transaction", "mean", "express_points_received", False),
    Family("reg_spent", "transaction", "mean", "regular_points_spent", False),
    Family("exp_spent", "transaction", "mean", "express_points_spent", False),
    Family("uniq_prod_by_trunc", "transaction", "distinct", PRODUCT, True),
    Family("trn_sum_from_iss", "transaction", "mean", "trn_sum_from_iss", True),
    Family("trn_sum_from_red", "transaction", "mean", "trn_sum_from_red", True),
)
FAMILY_BY_NAME = {f.name: f for f in FAMILIES}

# Suffixes of the four statistics: mean (no suffix), maximum, minimum, deviation.
STAT_SUFFIXES = ("", "_max", "_min", "_std")
# Window prefixes: all history, then the recent window.
WINDOW_PREFIXES = ("", "last_")

BASE_FEATURES = (
    "gender_M",
    "gender_F",
    "gender_U",
    "age",
    "first_issue_time",
    "first_redeem_time",
    "issue_redeem_delay",
)
DATE_FEATURES = (
    "first_issue_day",
    "first_issue_month",
    "first_issue_year",
    "first_redeem_day",
    "first_redeem_month",
    "first_redeem_year",
)


def family_columns(name: str, prefix: str = "") -> list[str]:
    return [f"{prefix}{name}{s}" for s in STAT_SUFFIXES]


def window_purchase_columns(prefix: str, families: tuple[str, ...] | None = None) -> list[str]:
    """The 43 purchase features of one window, in feature-table order."""
    names = [f.name for f in FAMILIES] if families is None else list(families)
    cols = [f"{prefix}count_all_purschases", f"{prefix}count_all_stores"]
    for name in names:
        cols += family_columns(name, prefix)
    cols.append(f"{prefix}lovely_prod_count")
    return cols


def _feature_table_order() -> list[str]:
    cols = list(BASE_FEATURES)
    for prefix in WINDOW_PREFIXES:
        cols += [f"{prefix}count_all_purschases", f"{prefix}count_all_stores"]
        for fam in FAMILIES:
            cols += family_columns(fam.name, prefix)
    cols += list(DATE_FEATURES)
    cols += ["lovely_prod_count", "last_lovely_prod_count"]
    return cols


# All 99 features in feature-table order.
ALL_FEATURES: tuple[str, ...] = tuple(_feature_table_order())

# The 53 features the batch model uses, in this fixed order.
SELECTED_FEATURES: tuple[str, ...] = (
    "first_issue_month", "reg_spent_std", "last_lovely_prod_count", "product_quant_max",
    "last_product_uni_max", "trn_sum_from_iss_max", "gender_M", "first_redeem_day", "gender_U",
    "last_uniq_prod_by_trunc_max", "count_all_purschases", "last_purch_sum_max",
    "last_count_all_stores", "last_reg_rec_max", "exp_rec_std", "first_redeem_time",
    "trn_sum_from_red_std", "last_count_all_purschases", "issue_redeem_delay", "reg_rec_std",
    "product_uni_max", "uniq_prod_by_trunc_max", "first_issue_day", "uniq_prod_by_trunc_std",
    "last_product_uni_std", "age", "purch_sum_max", "last_trn_sum_from_iss_std",
    "first_issue_year", "first_redeem_month", "count_all_stores", "last_trn_sum_from_red_std",
    "trn_sum_from_iss_std", "last_trn_sum_from_red_max", "product_uni_std", "exp_rec_max",
    "last_product_quant_std", "lovely_prod_count", "trn_sum_from_red_max", "last_exp_spent_std",
    "gender_F", "last_uniq_prod_by_trunc_std", "purch_sum_std", "exp_spent_std",
    "product_quant_std", "last_product_quant_max", "last_trn_sum_from_iss_max",
    "first_redeem_year", "last_reg_spent_max", "reg_rec_max", "last_reg_spent_std",
    "last_purch_sum_std", "first_issue_time",
)


# ---------------------------------------------------------------------------
# Client attributes


def profile_columns() -> list[Column]:
    """Seven base features as expressions over a card-holder row; missing becomes 0."""
    issue = epoch_seconds("first_issue_date")
    redeem = epoch_seconds("first_redeem_date")
    return [
        indicator("gender", "M").alias("gender_M"),
        indicator("gender", "F").alias("gender_F"),
        indicator("gender", "U").alias("gender_U"),
        F.coalesce(F.col("age").cast(T.LongType()), F.lit(0).cast(T.LongType())).alias("age"),
        F.coalesce(issue, F.lit(0.0)).alias("first_issue_time"),
        F.coalesce(redeem, F.lit(0.0)).alias("first_redeem_time"),
        F.coalesce(redeem - issue, F.lit(0.0)).alias("issue_redeem_delay"),
    ]


def date_part_columns() -> list[Column]:
    """Day, month and year of the issue and first redemption dates (NULL stays NULL)."""
    cols = []
    for source, stem in (("first_issue_date", "first_issue"), ("first_redeem_date", "first_redeem")):
        cols += [
            F.dayofmonth(source).alias(f"{stem}_day"),
            F.month(source).alias(f"{stem}_month"),
            F.year(source).alias(f"{stem}_year"),
        ]
    return cols


def client_profile(clients: DataFrame) -> DataFrame:
    """Seven base features per card holder."""
    return clients.select(CLIENT, *profile_columns())


def client_date_parts(clients: DataFrame) -> DataFrame:
    """Issue and redemption date parts per card holder."""
    return clients.select(CLIENT, *date_part_columns())


# ---------------------------------------------------------------------------
# Group grains


def transaction_groups(purchases: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Transaction grain: line counts and per-transaction values of both windows.

    For every transaction family the value over all lines is ``<name>`` and the
    value over recent lines only is ``last_<name>``.  ``recent_lines`` tells
    whether the transaction exists in the recent window at all.
    """
    recent = in_window(TIME, cutoff)
    aggs: list[Column] = [
        F.count(F.lit(1)).alias("lines"),
        count_where(recent).alias("recent_lines"),
    ]
    for fam in FAMILIES:
        if fam.grain != "transaction" or fam.kind == "distinct":
            continue
        value = clean_double(fam.column)
        recent_value = F.when(recent, value)
        if fam.kind == "mean":
            aggs += [F.avg(value).alias(fam.name), F.avg(recent_value).alias(f"last_{fam.name}")]
        else:  # an all-missing sum is 0
            aggs += [
                F.coalesce(F.sum(value), F.lit(0.0)).alias(fam.name),
                F.coalesce(F.sum(recent_value), F.lit(0.0)).alias(f"last_{fam.name}"),
            ]
    return purchases.groupBy(CLIENT, TXN).agg(*aggs)


def basket_groups(purchases: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Distinct non-null products per transaction, over all lines and recent lines."""
    recent = in_window(TIME, cutoff)
    per_product = purchases.groupBy(CLIENT, TXN, PRODUCT).agg(count_where(recent).alias("recent_lines"))
    has_recent = F.col("recent_lines") > 0
    return per_product.groupBy(CLIENT, TXN).agg(
        F.count(PRODUCT).alias("products"),
        F.count(F.when(has_recent, F.col(PRODUCT))).alias("recent_products"),
        (F.sum("recent_lines") > 0).alias("in_recent"),
    )


def shelf_groups(purchases: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Lines per (client, product, store), over all lines and recent lines."""
    recent = in_window(TIME, cutoff)
    return purchases.groupBy(CLIENT, PRODUCT, STORE).agg(
        F.count(F.lit(1)).alias("lines"),
        count_where(recent).alias("recent_lines"),
    )


def store_groups(shelf: DataFrame) -> DataFrame:
    """Distinct non-null products per (client, store).

    The NULL store forms a group here too; consumers skip it inside their
    aggregates.  Filtering it out first would be pushed below the shelf
    aggregation and keep the shelf grain from being shared with
    ``product_groups``.
    """
    has_recent = F.col("recent_lines") > 0
    return shelf.groupBy(CLIENT, STORE).agg(
        F.count(PRODUCT).alias("products"),
        F.count(F.when(has_recent, F.col(PRODUCT))).alias("recent_products"),
        (F.sum("recent_lines") > 0).alias("in_recent"),
        F.sum("lines").alias("lines"),
    )


def product_groups(shelf: DataFrame) -> DataFrame:
    """Lines per (client, product); the NULL product group is kept and skipped by consumers."""
    return shelf.groupBy(CLIENT, PRODUCT).agg(
        F.sum("lines").alias("lines"), F.sum("recent_lines").alias("recent_lines")
    )


# ---------------------------------------------------------------------------
# Client summaries


def _raw_stats(value: Column, name: str) -> list[Column]:
    return [
        F.avg(value).alias(f"{name}__mean"),
        F.max(value).alias(f"{name}__max"),
        F.min(value).alias(f"{name}__min"),
        F.stddev_samp(value).alias(f"{name}__std"),
    ]


def _finished_stats(name: str, log_scale: bool, has_group: Column) -> list[tuple[str, Column]]:
    raw = (f"{name}__mean", f"{name}__max", f"{name}__min", f"{name}__std")
    return [(f"{name}{s}", finish_stat(r, log_scale, has_group)) for r, s in zip(raw, STAT_SUFFIXES)]


def _transaction_summary(txn: DataFrame, families: list[Family], windows: tuple[str, ...]) -> DataFrame:
    valid = F.col(TXN).isNotNull()
    recent = valid & (F.col("recent_lines") > 0)
    aggs = [
        F.sum("lines").alias("count_all_purschases"),
        F.sum("recent_lines").alias("last_count_all_purschases"),
        count_where(valid).alias("_groups"),
        count_where(recent).alias("last__groups"),
    ]
    for fam in families:
        for prefix in windows:
            in_group = recent if prefix else valid
            aggs += _raw_stats(F.when(in_group, F.col(f"{prefix}{fam.name}")), f"{prefix}{fam.name}")
    return txn.groupBy(CLIENT).agg(*aggs)


def _basket_summary(baskets: DataFrame, windows: tuple[str, ...]) -> DataFrame:
    valid = F.col(TXN).isNotNull()
    recent = valid & F.col("in_recent")
    aggs = [count_where(valid).alias("_baskets"), count_where(recent).alias("last__baskets")]
    for prefix in windows:
        value = F.when(recent, F.col("recent_products")) if prefix else F.when(valid, F.col("products"))
        aggs += _raw_stats(value, f"{prefix}uniq_prod_by_trunc")
    return baskets.groupBy(CLIENT).agg(*aggs)


def _store_summary(stores: DataFrame, windows: tuple[str, ...]) -> DataFrame:
    # Every group has lines > 0.  Reading the column keeps the shelf
    # aggregation identical to the one behind the favourite product, so both
    # consumers share a single shuffle of the shelf grain.
    valid = F.col(STORE).isNotNull() & (F.col("lines") > 0)
    recent = valid & F.col("in_recent")
    aggs = [count_where(valid).alias("_stores"), count_where(recent).alias("last__stores")]
    for prefix in windows:
        value = F.when(recent, F.col("recent_products")) if prefix else F.when(valid, F.col("products"))
        aggs += _raw_stats(value, f"{prefix}product_uni")
    return stores.groupBy(CLIENT).agg(*aggs)


def _favourite_summary(products: DataFrame) -> DataFrame:
    valid = F.col(PRODUCT).isNotNull()
    return products.groupBy(CLIENT).agg(
        F.max(F.when(valid, F.col("lines"))).alias("lovely_prod_count"),
        F.max(F.when(valid & (F.col("recent_lines") > 0), F.col("recent_lines"))).alias("last_lovely_prod_count"),
    )


def _needed_blocks(columns: list[str]) -> dict[str, set]:
    """Work out which grains and windows the requested columns need."""
    need = {"families": set(), "windows": set(), "counts": False, "stores": False, "favourite": False}
    for col in columns:
        prefix = "last_" if col.startswith("last_") else ""
        body = col[len(prefix):]
        if body in ("count_all_purschases",):
            need["counts"] = True
        elif body == "count_all_stores":
            need["counts"] = True
            need["stores"] = True
        elif body == "lovely_prod_count":
            need["favourite"] = True
        else:
            for fam in FAMILIES:
                if body in family_columns(fam.name):
                    need["families"].add(fam.name)
                    break
            else:
                continue
        need["windows"].add(prefix)
    return need


def purchase_features(
    clients: DataFrame,
    purchases: DataFrame,
    columns: list[str] | tuple[str, ...],
    cutoff: str = DEFAULT_CUTOFF,
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Requested purchase features, one row per card holder.

    ``columns`` names purchase features of either window (for example
    ``purch_sum_max`` or ``last_count_all_stores``).  Only the grains those
    columns need are built, so a single family costs one grouping chain.
    ``keep`` names columns of ``clients`` to carry through unchanged.
    """
    columns = list(columns)
    need = _needed_blocks(columns)
    windows = tuple(p for p in WINDOW_PREFIXES if p in need["windows"])
    txn_families = [FAMILY_BY_NAME[n] for n in sorted(need["families"]) if FAMILY_BY_NAME[n].grain == "transaction" and FAMILY_BY_NAME[n].kind != "distinct"]

    # Lines of unknown clients never reach the output, but filtering them out
    # first would need a join of the full line table; the left join at client
    # grain below drops them after aggregation instead.
    lines = purchases
    if windows == ("last_",):  # the time filter then reaches the scan
        lines = purchases.where(F.col("transaction_datetime") >= ntz_literal(cutoff))
    summaries: list[DataFrame] = []
    # Transaction grain also carries the line counts that decide whether a
    # client has any line in a window.
    summaries.append(_transaction_summary(transaction_groups(lines, cutoff), txn_families, windows))
    if "uniq_prod_by_trunc" in need["families"]:
        summaries.append(_basket_summary(basket_groups(lines, cutoff), windows))
    shelf = None
    if need["stores"] or "product_uni" in need["families"]:
        shelf = shelf_groups(lines, cutoff)
        summaries.append(_store_summary(store_groups(shelf), windows))
    if need["favourite"]:
        shelf = shelf if shelf is not None else shelf_groups(lines, cutoff)
        summaries.append(_favourite_summary(product_groups(shelf)))

    joined = clients.select(CLIENT, *keep)
    for summary in summaries:
        joined = joined.join(summary, CLIENT, "left")

    out: dict[str, Column] = {}
    for prefix in windows:
        has_lines = F.col(f"{prefix}count_all_purschases") > 0
        out[f"{prefix}count_all_purschases"] = F.when(has_lines, F.col(f"{prefix}count_all_purschases"))
        if need["stores"]:
            out[f"{prefix}count_all_stores"] = F.when(
                has_lines, F.coalesce(F.col(f"{prefix}_stores"), F.lit(0).cast(T.LongType()))
            )
        for name in need["families"]:
            fam = FAMILY_BY_NAME[name]
            if fam.grain == "store":
                has_group = F.col(f"{prefix}_stores") > 0
            elif fam.kind == "distinct":
                has_group = F.col(f"{prefix}_baskets") > 0
            else:
                has_group = F.col(f"{prefix}_groups") > 0
            for out_name, expr in _finished_stats(f"{prefix}{name}", fam.log_scale, has_group):
                out[out_name] = expr
        if need["favourite"]:
            out[f"{prefix}lovely_prod_count"] = F.col(f"{prefix}lovely_prod_count")
    return joined.select(CLIENT, *keep, *[out[c].cast(T.LongType()).alias(c) for c in columns])


def client_feature_table(
    clients: DataFrame,
    purchases: DataFrame,
    cutoff: str = DEFAULT_CUTOFF,
    columns: list[str] | tuple[str, ...] = ALL_FEATURES,
) -> DataFrame:
    """The client feature table: all 99 features by default, or a chosen subset.

    One row per card holder.  Purchase features of a window are NULL for a
    client without lines in that window; filling happens at model input.
    Attribute features are projections of the card-holder row, so the only
    joins are the client-grain purchase summaries.
    """
    columns = list(columns)
    attribute_cols = [c for c in profile_columns() + date_part_columns()]
    attribute_names = list(BASE_FEATURES + DATE_FEATURES)
    wanted = [(n, c) for n, c in zip(attribute_names, attribute_cols) if n in columns]
    base = clients.select(CLIENT, *[c for _, c in wanted])
    purchase_cols = [c for c in columns if c not in attribute_names]
    if purchase_cols:
        base = purchase_features(base, purchases, purchase_cols, cutoff, keep=[n for n, _ in wanted])
    return base.select(CLIENT, *columns)
