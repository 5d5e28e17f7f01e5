"""Earnings reports over the silver trips.

Every report is a ``DataFrame -> DataFrame`` function of the silver trips with
its thresholds as keyword parameters. Each aggregates first (partial
aggregation runs before the shuffle, so a zone holding a large share of all
trips costs no more than any other), filters groups on unrounded measures,
rounds once at the end (half away from zero), then ranks the few aggregated
rows.

Ratios such as revenue per mile and the hourly rate are ratios of unrounded
means, not means of per-trip ratios.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.columns import (
    DISTANCE_EDGES,
    DISTANCE_LABELS,
    PAYMENT_LABELS,
    PAYMENT_LABELS_THREE_WAY,
    PAYMENT_OTHER,
    PAYMENT_OTHER_THREE_WAY,
    band_index_of_label,
    distance_band,
    distance_band_index,
    hourly_rate,
    month_text,
    payment_label,
    round_half_away,
    safe_ratio,
    weekday_name,
    weekday_number,
)
from farelens.operators.grouping import ranking_order, top_k, top_k_per_group, with_share

PLAUSIBLE_MINUTES = (1, 120)


def _n() -> Column:
    return F.count(F.lit(1))


def _r(c: Column | str, places: int = 2) -> Column:
    return round_half_away(c, places)


def _plausible(minutes: tuple[int, int]) -> Column:
    return F.col("trip_duration_minutes").between(*minutes)


def _measures(cond: Column | None = None, suffix: str = "") -> list[Column]:
    """Unrounded per-group measures over all rows, or only rows meeting ``cond``.

    ``n`` counts rows; ``sum_*`` and ``avg_*`` skip nulls, for earnings (e),
    distance (d), tip (t) and duration in minutes (m). Every report is
    finished from these columns, whether its rows were filtered before
    grouping or counted conditionally in a shared grouping.
    """
    def over(name: str) -> Column:
        return F.col(name) if cond is None else F.when(cond, F.col(name))

    n = F.count(F.lit(1)) if cond is None else F.count_if(cond)
    return [n.alias(f"n{suffix}"),
            F.sum(over("total_earnings")).alias(f"sum_e{suffix}"),
            F.avg(over("total_earnings")).alias(f"avg_e{suffix}"),
            F.sum(over("trip_distance")).alias(f"sum_d{suffix}"),
            F.avg(over("trip_distance")).alias(f"avg_d{suffix}"),
            F.avg(over("tip_amount")).alias(f"avg_t{suffix}"),
            F.avg(over("trip_duration_minutes")).alias(f"avg_m{suffix}")]


def _m(name: str, suffix: str) -> Column:
    return F.col(f"{name}{suffix}")


def _rate(suffix: str) -> Column:
    return hourly_rate(_m("avg_e", suffix), _m("avg_m", suffix))


# --- finishing: from grouped measures to report rows -----------------------

def _zone_report(g: DataFrame, limit: int, s: str = "", more: Sequence[str] = ()) -> DataFrame:
    rows = g.filter(F.col("pickup_zone").isNotNull()).select(
        "pickup_zone", "pickup_borough", _m("n", s).alias("trips"),
        _r(_m("sum_e", s)).alias("total_revenue"), _r(_m("avg_e", s)).alias("avg_earnings"),
        _r(_m("avg_d", s)).alias("avg_distance"), _r(_m("avg_t", s)).alias("avg_tip"), *more)
    return top_k(rows, "total_revenue", ["pickup_zone", "pickup_borough"], limit)


def _hour_report(g: DataFrame, s: str = "") -> DataFrame:
    return (g.select("pickup_hour", _m("n", s).alias("trips"),
                     _r(_m("sum_e", s)).alias("total_revenue"), _r(_m("avg_e", s)).alias("avg_earnings"),
                     _r(_m("avg_d", s)).alias("avg_distance"), _r(_m("avg_m", s)).alias("avg_duration_min"))
            .orderBy(F.asc_nulls_last("pickup_hour")))


def _band_report(g: DataFrame, s: str = "") -> DataFrame:
    return (g.select("distance_range", "_band", _m("n", s).alias("trips"),
                     _r(_m("sum_e", s)).alias("total_revenue"), _r(_m("avg_e", s)).alias("avg_earnings"),
                     _r(_m("sum_d", s)).alias("total_distance"),
                     _r(safe_ratio(_m("avg_e", s), _m("avg_d", s))).alias("revenue_per_mile"))
            .orderBy("_band").drop("_band"))


def _payment_report(g: DataFrame, labels: dict[int, str], other: str, s: str = "") -> DataFrame:
    return _labelled(_payment_rows(g, s), labels, other)


def _payment_rows(g: DataFrame, s: str = "") -> DataFrame:
    return g.select("payment_type", _m("n", s).alias("trips"),
                    _r(_m("sum_e", s)).alias("total_revenue"), _r(_m("avg_e", s)).alias("avg_earnings"),
                    _r(_m("avg_t", s)).alias("avg_tip"),
                    _r(safe_ratio(100.0 * _m("avg_t", s), _m("avg_e", s))).alias("tip_percentage"))


def _labelled(rows: DataFrame, labels: dict[int, str], other: str) -> DataFrame:
    """Payment rows by revenue, then code, with the code's label in its place."""
    return (rows.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("payment_type"))
                .select(payment_label("payment_type", labels, other).alias("payment_method"),
                        *[c for c in rows.columns if c != "payment_type"]))


def _day_report(g: DataFrame, s: str = "") -> DataFrame:
    return (g.select("day_name", "day_num", _m("n", s).alias("trips"),
                     _r(_m("sum_e", s)).alias("total_revenue"), _r(_m("avg_e", s)).alias("avg_earnings"),
                     _r(_m("avg_t", s)).alias("avg_tip"), _r(_m("avg_d", s)).alias("avg_distance"))
            .orderBy(F.asc_nulls_last("day_num")))


def _rate_rows(g: DataFrame, keys: Sequence[str], min_trips: int, with_tip: bool,
               s: str = "") -> DataFrame:
    """Hourly-rate rows of groups with a pickup zone and at least ``min_trips``."""
    cols = [*keys, _m("n", s).alias("trips"), _r(_m("avg_e", s)).alias("avg_fare"),
            _r(_m("avg_m", s), 1).alias("avg_duration_min"), _r(_rate(s)).alias("effective_hourly_rate")]
    if with_tip:
        cols.append(_r(_m("avg_t", s)).alias("avg_tip"))
    return (g.filter(F.col("pickup_zone").isNotNull() & (_m("n", s) >= max(min_trips, 1)))
            .select(*cols))


def _route_rows(g: DataFrame, keys: Sequence[str], s: str = "") -> DataFrame:
    """Directed routes with both zones, their unrounded mean and reported measures."""
    return (g.filter(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull()
                     & (_m("n", s) > 0))
            .select(*keys, _m("n", s).alias("trips"), _m("avg_e", s).alias("_mean_earnings"),
                    _r(_m("avg_e", s)).alias("avg_earnings"), _r(_m("avg_t", s)).alias("avg_tip"),
                    _r(_m("avg_d", s), 1).alias("avg_miles"), _r(_rate(s)).alias("hourly_rate")))


def _band_keys(edges: Sequence[float] = DISTANCE_EDGES, labels: Sequence[str] = DISTANCE_LABELS):
    return [distance_band("trip_distance", edges, labels).alias("distance_range"),
            distance_band_index("trip_distance", edges).alias("_band")]


def _day_keys():
    return [weekday_name("pickup_date").alias("day_name"), weekday_number("pickup_date").alias("day_num")]


# --- the seven reports ------------------------------------------------------

def earnings_by_zone(trips: DataFrame, limit: int = 20) -> DataFrame:
    """Top pickup zones by total revenue."""
    g = (trips.filter(F.col("pickup_zone").isNotNull())
         .groupBy("pickup_zone", "pickup_borough").agg(*_measures()))
    return _zone_report(g, limit)


def earnings_by_hour(trips: DataFrame) -> DataFrame:
    """Trips, revenue, earnings, distance and duration per pickup hour."""
    return _hour_report(trips.groupBy("pickup_hour").agg(*_measures()))


def trip_distance_analysis(trips: DataFrame, edges: Sequence[float] = DISTANCE_EDGES,
                           labels: Sequence[str] = DISTANCE_LABELS) -> DataFrame:
    """Earnings and revenue per mile in distance bands, shortest band first."""
    return _band_report(trips.groupBy(*_band_keys(edges, labels)).agg(*_measures()))


def payment_type_analysis(trips: DataFrame, labels: dict[int, str] = PAYMENT_LABELS,
                          other: str = PAYMENT_OTHER) -> DataFrame:
    """Earnings and tipping per payment code, largest revenue first.

    Grouping is by code, so every unlisted code (and null) gives its own
    row reading ``other``.
    """
    return _payment_report(trips.groupBy("payment_type").agg(*_measures()), labels, other)


def payment_three_way(trips: DataFrame) -> DataFrame:
    """The payment report with three labels: card, cash and other."""
    return payment_type_analysis(trips, PAYMENT_LABELS_THREE_WAY, PAYMENT_OTHER_THREE_WAY)


def _hourly_rate_groups(trips: DataFrame, keys: Sequence[str], minutes: tuple[int, int],
                        with_tip: bool, min_trips: int) -> DataFrame:
    g = (trips.filter(F.col("pickup_zone").isNotNull() & _plausible(minutes))
         .groupBy(*keys).agg(*_measures()))
    return _rate_rows(g, keys, min_trips, with_tip)


def hourly_rate_by_zone(trips: DataFrame, minutes: tuple[int, int] = PLAUSIBLE_MINUTES,
                        min_trips: int = 1000, limit: int = 15) -> DataFrame:
    """Busy pickup zones ranked by effective hourly earnings."""
    keys = ["pickup_zone", "pickup_borough"]
    return top_k(_hourly_rate_groups(trips, keys, minutes, True, min_trips),
                 "effective_hourly_rate", keys, limit)


def hourly_rate_by_zone_per_month(trips: DataFrame, minutes: tuple[int, int] = PLAUSIBLE_MINUTES,
                                  min_trips: int = 1000, limit: int = 15) -> DataFrame:
    """The hourly-rate zone ranking computed separately for each pickup month."""
    keys = ["pickup_zone", "pickup_borough"]
    monthly = trips.withColumn("pickup_month", month_text("pickup_date"))
    rows = _hourly_rate_groups(monthly, ["pickup_month", *keys], minutes, True, min_trips)
    return top_k_per_group(rows, "pickup_month", "effective_hourly_rate", keys, limit)


def hourly_rate_by_route(trips: DataFrame, to: str = "dropoff_zone",
                         minutes: tuple[int, int] = PLAUSIBLE_MINUTES,
                         min_trips: int = 100, limit: int = 15) -> DataFrame:
    """Routes from a pickup zone to ``to`` (a dropoff zone or borough)
    ranked by effective hourly earnings; a null destination is a group."""
    keys = ["pickup_zone", to]
    return top_k(_hourly_rate_groups(trips, keys, minutes, False, min_trips),
                 "effective_hourly_rate", keys, limit)


def hourly_rate_zone_to_borough(trips: DataFrame, **kw) -> DataFrame:
    """Effective hourly earnings from a pickup zone to a dropoff borough."""
    return hourly_rate_by_route(trips, to="dropoff_borough", **kw)


def _route_groups(trips: DataFrame, keys: Sequence[str], minutes: tuple[int, int]) -> DataFrame:
    """Directed routes with their unrounded mean and the reported measures."""
    g = (trips.filter(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull()
                      & _plausible(minutes))
         .groupBy(*keys).agg(*_measures()))
    return _route_rows(g, keys)


def _well_paid_band(routes: DataFrame, min_trips: int, max_trips: int, min_avg: float) -> DataFrame:
    return (routes.filter(F.col("trips").between(min_trips, max_trips)
                          & (F.col("_mean_earnings") > min_avg))
            .drop("_mean_earnings"))


def underserved_routes(trips: DataFrame, minutes: tuple[int, int] = PLAUSIBLE_MINUTES,
                       min_trips: int = 100, max_trips: int = 2000, min_avg: float = 30,
                       limit: int = 15) -> DataFrame:
    """Well-paid directed routes of modest volume, ranked by hourly earnings."""
    keys = ["pickup_zone", "dropoff_zone"]
    routes = _well_paid_band(_route_groups(trips, keys, minutes), min_trips, max_trips, min_avg)
    return top_k(routes, "hourly_rate", keys, limit)


def underserved_routes_per_month(trips: DataFrame, minutes: tuple[int, int] = PLAUSIBLE_MINUTES,
                                 min_trips: int = 100, max_trips: int = 2000,
                                 min_avg: float = 30, limit: int = 15) -> DataFrame:
    """The underserved-routes ranking computed separately for each pickup month."""
    keys = ["pickup_zone", "dropoff_zone"]
    monthly = trips.withColumn("pickup_month", month_text("pickup_date"))
    routes = _well_paid_band(_route_groups(monthly, ["pickup_month", *keys], minutes),
                             min_trips, max_trips, min_avg)
    return top_k_per_group(routes, "pickup_month", "hourly_rate", keys, limit)


def rare_routes_by_month(trips: DataFrame, minutes: tuple[int, int] = PLAUSIBLE_MINUTES,
                         min_trips: int = 1, max_trips: int = 99, min_avg: float = 30,
                         limit: int = 15) -> DataFrame:
    """Per pickup month, well-paid routes with fewer than 100 trips."""
    return underserved_routes_per_month(trips, minutes, min_trips, max_trips, min_avg, limit)


def route_volume_distribution(trips: DataFrame, minutes: tuple[int, int] = PLAUSIBLE_MINUTES,
                              min_trips: int = 100, max_trips: int = 2000,
                              min_avg: float = 30) -> DataFrame:
    """How many directed routes fall under, within and over the volume band.

    Routes are aggregated once; one global aggregate then counts every band,
    so all three bands appear even when empty.
    """
    routes = _route_groups(trips, ["pickup_zone", "dropoff_zone"], minutes)
    n = F.col("trips")
    well = F.col("_mean_earnings") > min_avg
    bands = {"under": n < min_trips, "within": n.between(min_trips, max_trips), "over": n > max_trips}
    aggs = []
    for name, cond in bands.items():
        aggs += [F.count_if(cond).alias(f"{name}_routes"),
                 F.count_if(cond & well).alias(f"{name}_well"),
                 F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint").alias(f"{name}_trips")]
    totals = routes.agg(*aggs)
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("band"),
                 F.col(f"{name}_routes").cast("bigint").alias("n_routes"),
                 F.col(f"{name}_well").cast("bigint").alias("n_well_paid"),
                 F.col(f"{name}_trips").alias("n_trips"))
        for name in bands])))


def day_of_week_analysis(trips: DataFrame) -> DataFrame:
    """Trips, revenue, earnings, tip and distance per weekday, Sunday first."""
    return _day_report(trips.groupBy(*_day_keys()).agg(*_measures()))


# --- further views of the same trips ----------------------------------------

def distance_band_share(trips: DataFrame) -> DataFrame:
    """The distance-band report with each band's percent of all trips."""
    report = trip_distance_analysis(trips)
    return with_share(report.withColumn("_band", distance_band_index_from_label()), "trips") \
        .orderBy("_band").drop("_band")


def distance_band_index_from_label(labels: Sequence[str] = DISTANCE_LABELS) -> Column:
    return band_index_of_label("distance_range", labels)


def payment_method_share(trips: DataFrame) -> DataFrame:
    """The payment report with each payment code's percent of all trips."""
    rows = _payment_rows(trips.groupBy("payment_type").agg(*_measures()))
    return _labelled(with_share(rows, "trips"), PAYMENT_LABELS, PAYMENT_OTHER)


def zone_scorecard(trips: DataFrame, limit: int = 20, minutes: tuple[int, int] = PLAUSIBLE_MINUTES,
                   min_trips: int = 1000, rate_limit: int = 15) -> DataFrame:
    """The top revenue zones with their hourly rate where the hourly ranking has one.

    Both measures come from one grouping of the trips; the hourly ranking then
    runs over the zones.
    """
    keys = ["pickup_zone", "pickup_borough"]
    zones = (trips.filter(F.col("pickup_zone").isNotNull()).groupBy(*keys)
             .agg(*_measures(), *_measures(_plausible(minutes), "_p")))
    rate = F.when(F.col("n_p") >= max(min_trips, 1), _r(_rate("_p")))
    place = F.row_number().over(Window.orderBy(F.col("_rate").isNull(), *ranking_order("_rate", keys)))
    ranked = zones.withColumn("_rate", rate).withColumn("effective_hourly_rate", F.when(place <= rate_limit, F.col("_rate")))
    return _zone_report(ranked, limit, more=("effective_hourly_rate",))


def daily_earnings(trips: DataFrame) -> DataFrame:
    """Trips, revenue, mean earnings and tip per pickup day."""
    return (trips.groupBy("pickup_date")
            .agg(_n().alias("trips"),
                 _r(F.sum("total_earnings")).alias("total_revenue"),
                 _r(F.avg("total_earnings")).alias("avg_earnings"),
                 _r(F.avg("tip_amount")).alias("avg_tip"))
            .orderBy(F.asc_nulls_last("pickup_date")))


def monthly_earnings_trend(trips: DataFrame) -> DataFrame:
    """Trips, revenue, earnings, tip and distance per pickup month."""
    return (trips.groupBy(month_text("pickup_date").alias("pickup_month"))
            .agg(_n().alias("trips"),
                 _r(F.sum("total_earnings")).alias("total_revenue"),
                 _r(F.avg("total_earnings")).alias("avg_earnings"),
                 _r(F.avg("tip_amount")).alias("avg_tip"),
                 _r(F.avg("trip_distance")).alias("avg_distance"))
            .orderBy(F.asc_nulls_last("pickup_month")))


def earnings_by_weekday_hour(trips: DataFrame) -> DataFrame:
    """Mean earnings for each weekday and hour."""
    return (trips.groupBy(weekday_number("pickup_date").alias("day_num"),
                          weekday_name("pickup_date").alias("day_name"), "pickup_hour")
            .agg(_n().alias("trips"),
                 _r(F.sum("total_earnings")).alias("total_revenue"),
                 _r(F.avg("total_earnings")).alias("avg_earnings"),
                 _r(F.avg("trip_duration_minutes")).alias("avg_duration_min"))
            .orderBy(F.asc_nulls_last("day_num"), F.asc_nulls_last("pickup_hour")))


def earnings_by_borough(trips: DataFrame) -> DataFrame:
    """Trips, revenue, earnings, tip and distance per pickup borough."""
    return (trips.groupBy("pickup_borough")
            .agg(_n().alias("trips"),
                 _r(F.sum("total_earnings")).alias("total_revenue"),
                 _r(F.avg("total_earnings")).alias("avg_earnings"),
                 _r(F.avg("tip_amount")).alias("avg_tip"),
                 _r(F.avg("trip_distance")).alias("avg_distance"))
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("pickup_borough")))


def earnings_by_zone_hour(trips: DataFrame) -> DataFrame:
    """Trips and mean earnings per pickup zone and hour, every group."""
    return (trips.filter(F.col("pickup_zone").isNotNull())
            .groupBy("pickup_zone", "pickup_borough", "pickup_hour")
            .agg(_n().alias("trips"),
                 _r(F.sum("total_earnings")).alias("total_revenue"),
                 _r(F.avg("total_earnings")).alias("avg_earnings"),
                 _r(F.avg("tip_amount")).alias("avg_tip")))


def tip_percentage_by_zone(trips: DataFrame, card_code: int = 1) -> DataFrame:
    """Tip as a percent of the total on card trips, per pickup zone."""
    return (trips.filter(F.col("pickup_zone").isNotNull() & (F.col("payment_type") == card_code))
            .groupBy("pickup_zone", "pickup_borough")
            .agg(_n().alias("trips"),
                 _r(F.avg("tip_amount")).alias("avg_tip"),
                 _r(safe_ratio(100.0 * F.avg("tip_amount"), F.avg("total_earnings"))).alias("tip_percentage"))
            .orderBy(F.desc_nulls_last("tip_percentage"), F.asc_nulls_last("pickup_zone"),
                     F.asc_nulls_last("pickup_borough")))


def duration_class(minutes: str = "trip_duration_minutes",
                   plausible: tuple[int, int] = PLAUSIBLE_MINUTES) -> Column:
    m = F.col(minutes)
    return (F.when(m < 0, "negative").when(m == 0, "zero")
             .when(m.between(*plausible), "plausible").when(m > plausible[1], "long")
             .otherwise("short"))


def duration_class_counts(trips: DataFrame) -> DataFrame:
    """Trips per pickup month and duration class."""
    return (trips.groupBy(month_text("pickup_date").alias("pickup_month"),
                          duration_class().alias("duration_class"))
            .agg(_n().alias("n_rows"))
            .orderBy(F.asc_nulls_last("pickup_month"), "duration_class"))


def trip_id_collisions(trips: DataFrame) -> DataFrame:
    """Trip labels carried by more than one silver row."""
    return (trips.filter(F.col("trip_id").isNotNull())
            .groupBy("trip_id")
            .agg(_n().alias("n_rows"), F.count_distinct("pickup_zone").alias("n_distinct_pickup_zones"))
            .filter(F.col("n_rows") > 1))


def approx_distinct_trip_ids_by_month(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Trips and an estimate of distinct trip labels per pickup month.

    The estimate is a HyperLogLog++ sketch merged across tasks, so it needs
    no shuffle of labels; ``rsd`` is its relative standard deviation.
    """
    return (trips.groupBy(month_text("pickup_date").alias("pickup_month"))
            .agg(_n().alias("trips"),
                 F.approx_count_distinct("trip_id", rsd).cast("double").alias("distinct_trip_ids"))
            .orderBy(F.asc_nulls_last("pickup_month")))


def approx_duration_quantiles_by_hour(trips: DataFrame, minutes: tuple[int, int] = PLAUSIBLE_MINUTES,
                                      accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile duration per pickup hour.

    Quantile sketches are merged across tasks; a rank error of at most
    ``1 / accuracy`` of each group's trips.
    """
    q = F.percentile_approx("trip_duration_minutes", [0.5, 0.9], accuracy)
    return (trips.filter(_plausible(minutes))
            .groupBy("pickup_hour")
            .agg(_n().alias("trips"), q.alias("_q"))
            .select("pickup_hour", "trips",
                    F.col("_q")[0].cast("double").alias("p50_minutes"),
                    F.col("_q")[1].cast("double").alias("p90_minutes"))
            .orderBy(F.asc_nulls_last("pickup_hour")))


def between_dates(trips: DataFrame, start, end) -> DataFrame:
    """Trips picked up on a date from ``start`` to ``end`` inclusive.

    On a silver table stored by pickup day the condition prunes partitions.
    """
    return trips.filter(F.col("pickup_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


# The seven reports a run computes and stores, by name.
REPORTS = {
    "earnings_by_zone": earnings_by_zone,
    "earnings_by_hour": earnings_by_hour,
    "trip_distance_analysis": trip_distance_analysis,
    "payment_type_analysis": payment_type_analysis,
    "hourly_rate_by_zone": hourly_rate_by_zone,
    "underserved_routes": underserved_routes,
    "day_of_week_analysis": day_of_week_analysis,
}


#: Group keys of the seven reports; all are computed by one grouping-sets aggregate.
_REPORT_SETS = {
    "zone": ["pickup_zone", "pickup_borough"],
    "hour": ["pickup_hour"],
    "band": ["distance_range", "_band"],
    "payment": ["payment_type"],
    "route": ["pickup_zone", "dropoff_zone"],
    "day": ["day_name", "day_num"],
}
_REPORT_KEYS = list(dict.fromkeys(k for keys in _REPORT_SETS.values() for k in keys))
_TOTALLED = {"e": "total_earnings", "d": "trip_distance", "t": "tip_amount", "m": "trip_duration_minutes"}


def report_totals(trips: DataFrame, by: Sequence[str] = (), minutes: tuple[int, int] = PLAUSIBLE_MINUTES) -> DataFrame:
    """Sums and counts of every group of the seven reports, for each value of ``by``, in one pass over the trips.

    Filters on group keys apply afterwards and the duration rule becomes a conditional
    measure. Sums and counts add up, so totals of some trips can be kept and joined with
    those of others: see :func:`reports_of`.
    """
    keyed = trips.select(*by, "pickup_zone", "pickup_borough", "dropoff_zone", "pickup_hour", "payment_type", *_band_keys(), *_day_keys(), *_TOTALLED.values())
    totals = []
    for cond, s in ((F.lit(True), ""), (_plausible(minutes), "_p")):
        totals.append(F.count_if(cond).alias(f"n{s}"))
        for m, name in _TOTALLED.items():
            kept = F.when(cond, F.col(name).cast("double"))
            totals += [F.sum(kept).alias(f"sum_{m}{s}"), F.count(kept).alias(f"n_{m}{s}")]
    return (keyed.groupingSets([[*by, *keys] for keys in _REPORT_SETS.values()], *by, *_REPORT_KEYS)
            .agg(F.grouping_id().alias("_gid"), *totals))


def reports_of(totals: DataFrame) -> dict[str, DataFrame]:
    """All seven reports from the totals of :func:`report_totals`, whatever these were taken by.

    The added-up groups (one per zone, route, hour, band, payment code and weekday, so
    bounded by the zone list) are checkpointed once; each report is then finished from
    them with its default thresholds, exactly as when it runs alone.
    """
    names = [f"{x}{s}" for s in ("", "_p") for x in ("n", *(f"{kind}_{m}" for m in _TOTALLED for kind in ("sum", "n")))]
    groups = (totals.groupBy("_gid", *_REPORT_KEYS).agg(*(F.sum(n).alias(n) for n in names))
              .withColumns({f"avg_{m}{s}": F.try_divide(f"sum_{m}{s}", f"n_{m}{s}") for m in _TOTALLED for s in ("", "_p")})
              .checkpoint())

    def rows(name: str) -> DataFrame:
        gid = 0
        for k in _REPORT_KEYS:
            gid = (gid << 1) | (0 if k in _REPORT_SETS[name] else 1)
        return groups.filter(F.col("_gid") == gid)

    zone_keys, route_keys = ["pickup_zone", "pickup_borough"], ["pickup_zone", "dropoff_zone"]
    return {
        "earnings_by_zone": _zone_report(rows("zone"), 20),
        "earnings_by_hour": _hour_report(rows("hour")),
        "trip_distance_analysis": _band_report(rows("band")),
        "payment_type_analysis": _payment_report(rows("payment"), PAYMENT_LABELS, PAYMENT_OTHER),
        "hourly_rate_by_zone": top_k(_rate_rows(rows("zone"), zone_keys, 1000, True, "_p"),
                                     "effective_hourly_rate", zone_keys, 15),
        "underserved_routes": top_k(_well_paid_band(_route_rows(rows("route"), route_keys, "_p"),
                                                    100, 2000, 30),
                                    "hourly_rate", route_keys, 15),
        "day_of_week_analysis": _day_report(rows("day")),
    }


def analyze(trips: DataFrame, minutes: tuple[int, int] = PLAUSIBLE_MINUTES) -> dict[str, DataFrame]:
    """All seven reports from one pass over the trips."""
    return reports_of(report_totals(trips, minutes=minutes))
