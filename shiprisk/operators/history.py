"""Point-in-time history features: trailing counts, means and observed rates per entity.

For a row at time ``t`` and a width ``W`` the priors are rows of the same entity with
``t - W <= t' < t``; rows tied with ``t`` are never priors, and an empty window gives 0.
An *observed* rate only uses priors whose outcome was known strictly before ``t``.

Each prior becomes enter / leave deltas on the microsecond clock:

* counted and summed:   +1 / +v at ``t' + 1``, -1 / -v at ``t' + W + 1``;
* observed rate:        +1 / +y at ``max(t', o) + 1``, -1 / -y at ``t' + W + 1`` (if that is later);

and :func:`~shiprisk.operators.running.as_of_totals` adds them up for every query time. Money is
summed in decimals so that adding and removing values leaves no rounding residue.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.functions.clocks import MICROS_PER_DAY, micros
from shiprisk.functions.text import clean_category
from shiprisk.operators.running import as_of_totals

MONEY = "decimal(38,10)"


@dataclass(frozen=True)
class WindowSpec:
    """Which trailing statistics to keep for one entity (widths in days).

    ``count_windows`` give prior counts, ``rate_windows`` mean ``label`` over priors, ``observed_windows``
    mean ``label`` over priors whose ``observed`` clock is before the query time, and ``sum_windows``
    the mean of each of ``sum_cols`` over priors.
    """

    label: str | None = None
    observed: str | None = None
    count_windows: tuple = ()
    rate_windows: tuple = ()
    observed_windows: tuple = ()
    sum_windows: tuple = ()
    sum_cols: tuple = ()

    @property
    def counted(self) -> list[int]:
        return sorted(set(self.count_windows) | set(self.rate_windows) | set(self.sum_windows))

    @property
    def widths(self) -> list[int]:
        return sorted(set(self.counted) | set(self.observed_windows))

    def fields(self) -> list[str]:
        """Names of the running totals the statistics are computed from."""
        out = [f"c{w}" for w in self.counted]
        out += [f"y{w}" for w in self.rate_windows]
        out += [f"od{w}" for w in self.observed_windows] + [f"oy{w}" for w in self.observed_windows]
        out += [f"s_{c}_{w}" for c in self.sum_cols for w in self.sum_windows]
        return out

    def statistics(self) -> dict[str, Column]:
        """``count_{W}``, ``rate_{W}``, ``obscount_{W}``, ``obsrate_{W}`` and ``mean_{col}_{W}`` from the totals; 0 when empty."""

        def ratio(num, den):
            return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den).cast("double")).otherwise(
                F.lit(0.0))

        out = {f"count_{w}": F.col(f"c{w}").cast("double") for w in self.count_windows}
        out.update({f"rate_{w}": ratio(f"y{w}", f"c{w}") for w in self.rate_windows})
        out.update({f"obscount_{w}": F.col(f"od{w}").cast("double") for w in self.observed_windows})
        out.update({f"obsrate_{w}": ratio(f"oy{w}", f"od{w}") for w in self.observed_windows})
        out.update({f"mean_{c}_{w}": ratio(f"s_{c}_{w}", f"c{w}") for c in self.sum_cols for w in self.sum_windows})
        return out


def _zero(field: str) -> Column:
    return F.lit(0).cast(MONEY) if field.startswith("s_") else F.lit(0).cast("long")


def window_deltas(time: str, spec: WindowSpec) -> Column:
    """Enter / leave deltas of an event: structs of ``t`` and one field per total of ``spec``, some of them null.

    There are at most ``2 + widths``: one entering its counts and sums, one entering its observed outcome (the same
    instant for every width), and one per width leaving both at once.
    """
    t = micros(time)
    y = F.coalesce(F.col(spec.label), F.lit(0)).cast("long") if spec.label else F.lit(0).cast("long")
    count_ws = spec.counted
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")

    def end(w: int) -> Column:
        return t + F.lit(w * MICROS_PER_DAY + 1)

    enter = {f"c{w}": one for w in count_ws}
    enter.update({f"y{w}": y for w in spec.rate_windows})
    enter.update({f"s_{c}_{w}": F.col(c).cast(MONEY) for c in spec.sum_cols for w in spec.sum_windows})
    structs = [_delta(t + 1, spec, enter)]
    live: dict[int, Column] = {}
    if spec.observed_windows:
        seen_at = F.greatest(t, micros(spec.observed)) + 1
        live = {w: F.col(spec.observed).isNotNull() & (seen_at < end(w)) for w in spec.observed_windows}
        seen = {}
        for w, on in live.items():
            seen[f"od{w}"] = F.when(on, one).otherwise(none)
            seen[f"oy{w}"] = F.when(on, y).otherwise(none)
        structs.append(F.when(reduce(lambda a, b: a | b, live.values()), _delta(seen_at, spec, seen)))
    for w in spec.widths:
        upd = {}
        if w in count_ws:
            upd[f"c{w}"] = -one
        if w in spec.rate_windows:
            upd[f"y{w}"] = -y
        if w in spec.sum_windows:
            upd.update({f"s_{c}_{w}": -F.col(c).cast(MONEY) for c in spec.sum_cols})
        if w in live:
            upd[f"od{w}"] = F.when(live[w], -one).otherwise(none)
            upd[f"oy{w}"] = F.when(live[w], -y).otherwise(none)
        structs.append(_delta(end(w), spec, upd))
    return F.array(*structs)


def _delta(at: Column, spec: WindowSpec, updates: dict) -> Column:
    return F.struct(at.alias("t"), *[updates.get(f, _zero(f)).alias(f) for f in spec.fields()])


def trailing_stats(events: DataFrame, keys: list[str], time: str, *, label: str | None = None,
                   observed: str | None = None, count_windows=(), rate_windows=(), observed_windows=(),
                   sum_windows=(), sum_cols=(), queries: DataFrame | None = None, payload=("order_id",),
                   block_days: int = 90) -> DataFrame:
    """Trailing-window statistics of ``events`` evaluated at each query row (default: every event).

    Returns the query payload with ``count_{W}`` (priors), ``rate_{W}`` (mean ``label`` over priors),
    ``obsrate_{W}`` (mean ``label`` over priors observed before the query time, via ``observed``) and
    ``mean_{col}_{W}`` (mean of ``col`` over priors), all doubles and 0 for an empty window.

    A key's time is cut into blocks of ``block_days``, so a large key is spread over as many tasks as it has blocks. An event
    goes to each block that its widest window reaches into, and becomes deltas only there.
    """
    spec = WindowSpec(label, observed, tuple(count_windows), tuple(rate_windows), tuple(observed_windows),
                      tuple(sum_windows), tuple(sum_cols))
    t = micros(time)

    def block(at: Column) -> Column:
        return F.floor(at / F.lit(block_days * MICROS_PER_DAY)).cast("long")

    values = dict.fromkeys([*keys, time, *[c for c in (label, observed) if c], *sum_cols])
    reached = F.explode(F.sequence(block(t + 1), block(t + max(spec.widths) * MICROS_PER_DAY)))
    priors = events.select(*values, reached.alias("_blk"), F.lit(False).alias("_asks"))
    asking = (queries if queries is not None else events).select(
        *dict.fromkeys([*keys, time, *payload]), block(t).alias("_blk"), F.lit(True).alias("_asks"))
    rows = priors.unionByName(asking, allowMissingColumns=True).repartition(*keys, "_blk")
    deltas = F.when(F.col("_asks"), F.array(_delta(t, spec, {}))).otherwise(window_deltas(time, spec))
    rows = rows.select(*dict.fromkeys([*keys, *payload]), "_blk", "_asks", F.explode(deltas).alias("_d")).where(
        F.col("_asks") | (block(F.col("_d.t")) <= F.col("_blk"))).select("*", "_d.*").drop("_d")
    totals = as_of_totals(rows, [*keys, "_blk"], spec.fields(), "t", "_asks")
    return totals.select(*[F.col(p) for p in payload], *[c.alias(n) for n, c in spec.statistics().items()])


def history_events(labelled: DataFrame, baskets: DataFrame) -> DataFrame:
    """Labelled orders that have lines, with the entities and values their history is built from."""
    return labelled.join(
        baskets.select("order_id", F.col("primary_seller").alias("seller_id"), "primary_category",
                       F.col("freight_value").alias("order_freight"), F.col("basket_value").alias("order_basket")),
        "order_id",
    ).withColumn("category_key", clean_category("primary_category"))


def seller_history(events: DataFrame, windows=(7, 30, 90), queries: DataFrame | None = None) -> DataFrame:
    """Seller order counts and observed slow-delivery rates before each scan (of ``queries``, default events)."""
    s = trailing_stats(events, ["seller_id"], "handoff_ts", label="long_delivery", observed="delivered_ts",
                       count_windows=windows, observed_windows=windows, payload=("order_id", "seller_id", "handoff_ts"),
                       queries=queries)
    return s.select(
        "order_id", "seller_id", "handoff_ts",
        *[F.col(f"count_{w}").alias(f"seller_order_count_{w}d") for w in windows],
        *[F.col(f"obsrate_{w}").alias(f"seller_late_rate_{w}d") for w in windows])


def refresh_seller_history(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Rows of :func:`seller_history` over ``events`` that ``stored``, an earlier build, lacks or holds with other values.

    ``change`` is ``added`` or ``changed``. Only sellers with an order that is not in the stored series are
    computed anew; nothing can have changed for the others.
    """
    new = events.join(stored.select("order_id"), "order_id", "left_anti")
    touched = new.select(F.col("seller_id").alias("_seller")).distinct()
    fresh = seller_history(events.join(touched, F.col("seller_id").eqNullSafe(F.col("_seller")), "left_semi"))
    values = [c for c in fresh.columns if c.startswith(("seller_order_count", "seller_late_rate"))]
    old = stored.select("order_id", F.struct(*values).alias("_old"))
    both = fresh.join(old, "order_id", "left").where(~F.struct(*values).eqNullSafe(F.col("_old")))
    return both.select("order_id", F.when(F.col("_old").isNull(), "added").otherwise("changed").alias("change"),
                       "seller_id", "handoff_ts", *values)


def seller_spend(events: DataFrame, windows=(30, 90), queries: DataFrame | None = None) -> DataFrame:
    """Seller mean freight and basket value over prior orders."""
    s = trailing_stats(events, ["seller_id"], "handoff_ts", sum_windows=windows,
                       sum_cols=("order_freight", "order_basket"), queries=queries)
    return s.select(
        "order_id",
        *[F.col(f"mean_order_freight_{w}").alias(f"seller_avg_freight_{w}d") for w in windows],
        *[F.col(f"mean_order_basket_{w}").alias(f"seller_avg_basket_{w}d") for w in windows])


def customer_history(events: DataFrame, count_windows=(30, 90), rate_windows=(90,),
                     queries: DataFrame | None = None) -> DataFrame:
    """Buyer prior order counts and observed slow-delivery rate (entity is ``customer_id``)."""
    s = trailing_stats(events, ["customer_id"], "handoff_ts", label="long_delivery", observed="delivered_ts",
                       count_windows=count_windows, observed_windows=rate_windows, queries=queries)
    return s.select(
        "order_id",
        *[F.col(f"count_{w}").alias(f"customer_order_count_{w}d") for w in count_windows],
        *[F.col(f"obsrate_{w}").alias(f"customer_late_rate_{w}d") for w in rate_windows])


def category_history(events: DataFrame, rate_windows=(30, 90), count_windows=(90,), block_days: int = 30,
                     queries: DataFrame | None = None) -> DataFrame:
    """Primary-category observed slow-delivery rates and prior counts; few, very large entities.

    Categories are few and large, so their blocks are shorter: a category is spread over one task for each 30 days.
    """
    s = trailing_stats(events, ["category_key"], "handoff_ts", label="long_delivery", observed="delivered_ts",
                       count_windows=count_windows, observed_windows=rate_windows, block_days=block_days,
                       queries=queries)
    return s.select(
        "order_id",
        *[F.col(f"obsrate_{w}").alias(f"category_late_rate_{w}d") for w in rate_windows],
        *[F.col(f"count_{w}").alias(f"category_order_count_{w}d") for w in count_windows])


# Entity history: for each kind, the key column, its statistics and the time block (days) its running
# sums are cut into. Categories are few and large, so their blocks are shorter.
ENTITY_WINDOWS = {
    "seller": ("seller_id", WindowSpec(label="long_delivery", observed="delivered_ts", count_windows=(7, 30, 90),
                                       observed_windows=(7, 30, 90), sum_windows=(30, 90),
                                       sum_cols=("order_freight", "order_basket")), 90),
    "customer": ("customer_id", WindowSpec(label="long_delivery", observed="delivered_ts", count_windows=(30, 90),
                                           observed_windows=(90,)), 90),
    "category": ("category_key", WindowSpec(label="long_delivery", observed="delivered_ts", count_windows=(90,),
                                            observed_windows=(30, 90)), 30),
}

# Output name of each entity statistic.
ENTITY_FEATURES = {
    "seller": [("count_7", "seller_order_count_7d"), ("count_30", "seller_order_count_30d"),
               ("count_90", "seller_order_count_90d"), ("obsrate_7", "seller_late_rate_7d"),
               ("obsrate_30", "seller_late_rate_30d"), ("obsrate_90", "seller_late_rate_90d"),
               ("mean_order_freight_30", "seller_avg_freight_30d"), ("mean_order_freight_90", "seller_avg_freight_90d"),
               ("mean_order_basket_30", "seller_avg_basket_30d"), ("mean_order_basket_90", "seller_avg_basket_90d")],
    "customer": [("count_30", "customer_order_count_30d"), ("count_90", "customer_order_count_90d"),
                 ("obsrate_90", "customer_late_rate_90d")],
    "category": [("obsrate_30", "category_late_rate_30d"), ("obsrate_90", "category_late_rate_90d"),
                 ("count_90", "category_order_count_90d")],
}


def kind_trailing_stats(events: DataFrame, time: str, kinds: dict, outputs: dict,
                        queries: DataFrame | None = None, key: str = "order_id") -> DataFrame:
    """Trailing statistics of several entity kinds, one row per query ``key``.

    ``kinds`` maps a kind name to ``(entity column, WindowSpec, block days)`` and ``outputs`` maps it to
    ``[(statistic, output column), ...]``. Each kind is one running-sum pass over its own narrow deltas
    (statistics of one entity and clock share a pass), and the one-row-per-order results are joined on
    ``key``. Query rows with a null entity get no priors for that kind.
    """
    q = queries if queries is not None else events
    out = None
    for kind, (entity, spec, days) in kinds.items():
        s = trailing_stats(events.where(F.col(entity).isNotNull()), [entity], time, label=spec.label,
                           observed=spec.observed, count_windows=spec.count_windows,
                           rate_windows=spec.rate_windows, observed_windows=spec.observed_windows,
                           sum_windows=spec.sum_windows, sum_cols=spec.sum_cols, queries=q,
                           payload=(key,), block_days=days)
        part = s.select(key, *[F.col(stat).alias(name) for stat, name in outputs[kind]])
        out = part if out is None else out.join(part, key)
    return out


def entity_history(events: DataFrame, queries: DataFrame | None = None) -> DataFrame:
    """The 16 history features, one row per query order (default: per event order).

    ``queries`` needs ``order_id``, ``seller_id``, ``customer_id``, ``category_key`` and ``handoff_ts``;
    rows with a null entity get no priors for that entity. Seller counts, rates and spend share one pass.
    """
    return kind_trailing_stats(events, "handoff_ts", ENTITY_WINDOWS, ENTITY_FEATURES, queries=queries)


def _rate_outputs(prefix: str, windows) -> list[tuple[str, str]]:
    return ([(f"count_{w}", f"{prefix}_count_{w}d") for w in windows]
            + [(f"rate_{w}", f"{prefix}_rate_{w}d") for w in windows])


def _rates(label: str, windows) -> WindowSpec:
    return WindowSpec(label=label, count_windows=windows, rate_windows=windows)


# Route history: key column, statistics and block days of each kind; rates are over every prior order
# except the observed seller rate, which only uses priors delivered before the prediction clock.
ROUTE_WINDOWS = {
    "seller_miss": ("seller_id", _rates("promise_miss", (7, 30, 90)), 90),
    "customer_miss": ("customer_id", _rates("promise_miss", (90,)), 90),
    "category_miss": ("category_key", _rates("promise_miss", (30, 90)), 30),
    "route_miss": ("route_key", _rates("promise_miss", (30, 90)), 30),
    "seller_dest_miss": ("seller_dest_key", _rates("promise_miss", (30, 90)), 90),
    "seller_limit_miss": ("seller_id", _rates("limit_miss", (30, 90)), 90),
    "seller_miss_obs": ("seller_id", WindowSpec(label="promise_miss", observed="delivered_ts",
                                                observed_windows=(30, 90)), 90),
}
ROUTE_FEATURES = {
    "seller_miss": _rate_outputs("seller_miss", (7, 30, 90)),
    "customer_miss": _rate_outputs("customer_miss", (90,)),
    "category_miss": _rate_outputs("category_miss", (30, 90)),
    "route_miss": _rate_outputs("route_miss", (30, 90)),
    "seller_dest_miss": _rate_outputs("seller_dest_miss", (30, 90)),
    "seller_limit_miss": _rate_outputs("seller_limit_miss", (30, 90)),
    "seller_miss_obs": [(f"obs{part}_{w}", f"seller_miss_obs_{part}_{w}d") for part in ("count", "rate") for w in (30, 90)],
}


def route_history(events: DataFrame) -> DataFrame:
    """Promise-miss history on the prediction clock by seller, buyer, category, route and seller-destination.

    Plain rates use every prior order (as placed before the current one); the observed seller rate
    uses only priors delivered before the current prediction clock. The ship-limit miss rate is by
    seller. ``events`` needs ``seller_state``, ``customer_state`` and ``limit_miss``.
    """
    e = (events
         .withColumn("route_key", F.concat_ws("|", F.coalesce("seller_state", F.lit("unknown")),
                                             F.coalesce("customer_state", F.lit("unknown"))))
         .withColumn("seller_dest_key", F.concat_ws("|", "seller_id", F.coalesce("customer_state", F.lit("unknown")))))
    return kind_trailing_stats(e, "prediction_ts", ROUTE_WINDOWS, ROUTE_FEATURES)
