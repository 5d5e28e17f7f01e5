"""Driver advice: best and worst choices and the headline lines.

The best-and-worst picks read report rows (at most a few hundred); the
headline reads trips once for all of its topics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.columns import (
    PAYMENT_LABELS_THREE_WAY,
    PAYMENT_OTHER_THREE_WAY,
    distance_band,
    distance_band_index,
    hourly_rate,
    payment_label,
    round_half_away,
    weekday_name,
    weekday_number,
)
from farelens.operators.grouping import best_and_worst
from farelens.plans import reports


def best_and_worst_hour(trips: DataFrame) -> DataFrame:
    """Best and worst pickup hour by mean earnings per trip."""
    return best_and_worst(reports.earnings_by_hour(trips), "pickup_hour")


def best_and_worst_day(trips: DataFrame) -> DataFrame:
    """Best and worst weekday by mean earnings per trip."""
    return best_and_worst(reports.day_of_week_analysis(trips), "day_num")


def best_and_worst_distance_band(trips: DataFrame) -> DataFrame:
    """Best and worst distance band by mean earnings per trip."""
    return best_and_worst(reports.trip_distance_analysis(trips), "distance_range")


def best_and_worst_payment(trips: DataFrame) -> DataFrame:
    """Best and worst three-way payment method by mean earnings per trip.

    Several codes may share a label; ties go to the smaller label, then to
    the row with more trips.
    """
    return best_and_worst(reports.payment_three_way(trips), "payment_method",
                          tie_keys=[F.col("payment_method"), -F.col("trips")])


# Grouping sets of the headline, each with the keys it groups by.
_HEADLINE_SETS = {
    "hour": ["pickup_hour"],
    "day": ["day_num", "day_name"],
    "payment": ["payment_type"],
    "distance": ["band", "distance_range"],
    "zone": ["pickup_zone", "pickup_borough"],
    "route": ["pickup_zone", "dropoff_zone"],
}


def _grouping_id_of(keys: list[str], all_keys: list[str]) -> int:
    """The ``grouping_id()`` of a set: a 1 bit for every key it leaves out."""
    gid = 0
    for k in all_keys:
        gid = (gid << 1) | (0 if k in keys else 1)
    return gid


def headline_advice(trips: DataFrame, minutes: tuple[int, int] = reports.PLAUSIBLE_MINUTES,
                    route_min_trips: int = 100) -> DataFrame:
    """One line of advice per topic, naming the best choice and its figure.

    Topics: best hour, day and payment method (three labels) by mean
    earnings, the best route by effective hourly rate, the distance band
    with most trips (its share of trips) and the top revenue zone. A topic
    whose report is empty has no line.

    All six groupings come from one scan: a grouping-sets aggregate (partial
    aggregation before a single shuffle) followed by one global aggregate that
    picks each topic's best group with ``min_by`` under the same rounding and
    tie rules as the reports.
    """
    plausible = F.col("trip_duration_minutes").between(*minutes)
    keyed = trips.select(
        "pickup_hour", weekday_number("pickup_date").alias("day_num"),
        weekday_name("pickup_date").alias("day_name"), "payment_type",
        distance_band_index("trip_distance").alias("band"),
        distance_band("trip_distance").alias("distance_range"),
        "pickup_zone", "pickup_borough", "dropoff_zone", "total_earnings",
        F.when(plausible, F.col("total_earnings")).alias("_e_plausible"),
        F.when(plausible, F.col("trip_duration_minutes")).alias("_m_plausible"),
        plausible.alias("_plausible"))
    all_keys = list(dict.fromkeys(k for keys in _HEADLINE_SETS.values() for k in keys))
    groups = (keyed.groupingSets([list(keys) for keys in _HEADLINE_SETS.values()], *all_keys)
              .agg(F.grouping_id().alias("_gid"),
                   F.count(F.lit(1)).alias("trips"),
                   round_half_away(F.avg("total_earnings"), 2).alias("avg_earnings"),
                   round_half_away(F.sum("total_earnings"), 2).alias("total_revenue"),
                   F.count_if(F.col("_plausible")).alias("plausible_trips"),
                   round_half_away(hourly_rate(F.avg("_e_plausible"), F.avg("_m_plausible")), 2)
                   .alias("rate")))
    gid = {topic: _grouping_id_of(keys, all_keys) for topic, keys in _HEADLINE_SETS.items()}

    def of(topic, extra=None):
        cond = F.col("_gid") == gid[topic]
        return cond if extra is None else cond & extra

    def pick(topic, cond, choice, value, order):
        return F.min_by(F.when(of(topic, cond), F.struct(choice.cast("string").alias("choice"),
                                                         value.cast("double").alias("value"))),
                        F.when(of(topic, cond), F.struct(*order))).alias(topic)

    avg, trips_n = F.col("avg_earnings"), F.col("trips")
    label = payment_label("payment_type", PAYMENT_LABELS_THREE_WAY, PAYMENT_OTHER_THREE_WAY)
    rate, pz, dz = F.col("rate"), F.col("pickup_zone"), F.col("dropoff_zone")
    best = groups.agg(
        pick("hour", avg.isNotNull(), F.col("pickup_hour"), avg, [-avg, F.col("pickup_hour")]),
        pick("day", avg.isNotNull(), F.col("day_name"), avg, [-avg, F.col("day_num")]),
        pick("payment", avg.isNotNull(), label, avg, [-avg, label, -trips_n]),
        pick("route", pz.isNotNull() & (F.col("plausible_trips") >= route_min_trips),
             F.concat(F.coalesce(pz, F.lit("")), F.lit(" -> "), F.coalesce(dz, F.lit(""))), rate,
             [rate.isNull(), -rate, pz.isNull(), pz, dz.isNull(), dz]),
        pick("distance", None, F.col("distance_range"), trips_n, [-trips_n, F.col("band")]),
        pick("zone", pz.isNotNull(), pz, F.col("total_revenue"),
             [F.col("total_revenue").isNull(), -F.col("total_revenue"), pz,
              F.col("pickup_borough").isNull(), F.col("pickup_borough")]),
        F.sum(F.when(of("distance"), trips_n)).alias("_all_trips"))
    measures = {"hour": "avg_earnings", "day": "avg_earnings", "payment": "avg_earnings",
                "route": "effective_hourly_rate", "distance": "pct_of_total", "zone": "total_revenue"}
    share = round_half_away(F.try_divide(100.0 * F.col("distance.value"), F.col("_all_trips")), 1)
    lines = best.select(F.inline(F.array(*[
        F.struct(F.lit(topic).alias("topic"), F.col(f"{topic}.choice").alias("choice"),
                 F.lit(measure).alias("measure"),
                 (share if topic == "distance" else F.col(f"{topic}.value")).alias("value"))
        for topic, measure in measures.items()])))
    return lines.filter(F.col("choice").isNotNull())


def backtest_advice(trips: DataFrame, min_zone_trips: int = 1000) -> DataFrame:
    """What following one month's advice would have earned in the next month.

    ``trips`` are silver trips with ``source_month``. The best hour, weekday and busy
    zone of each month are tried on the next month present: ``gain`` is how much more
    a trip earned there than the month's mean trip. Trips are counted once, by month
    and choice; all else works on these few rows.
    """
    def choice(topic: str, value: Column, place: Column) -> Column:
        return F.struct(F.lit(topic).alias("topic"), value.cast("string").alias("choice"), place.cast("bigint").alias("place"))

    paid = trips.filter(F.col("total_earnings").isNotNull() & ~F.isnan("total_earnings"))
    options = F.array(choice("all", F.lit("all"), F.lit(0)), choice("hour", F.col("pickup_hour"), F.col("pickup_hour")),
                      choice("day", weekday_name("pickup_date"), weekday_number("pickup_date")), choice("zone", F.col("pickup_zone"), F.lit(0)))
    seen = (paid.select("source_month", "total_earnings", F.inline(options)).filter("choice IS NOT NULL")
            .groupBy("source_month", "topic", "choice", "place").agg(F.count("*").alias("n"), F.avg("total_earnings").alias("mean"))
            .checkpoint())  # read three times
    whole = seen.filter("topic = 'all'")
    months = whole.select(F.lag("source_month").over(Window.orderBy("source_month")).alias("learned"), "source_month", F.col("mean").alias("all_earnings")).filter("learned IS NOT NULL")
    best = Window.partitionBy("source_month", "topic").orderBy(F.desc(round_half_away("mean", 2)), "place", "choice")
    advised = (seen.filter(F.col("topic").isin("hour", "day") | ((F.col("topic") == "zone") & (F.col("n") >= min_zone_trips)))
               .withColumn("rank", F.row_number().over(best)).filter("rank = 1").select(F.col("source_month").alias("learned"), "topic", "choice"))
    followed = seen.select("source_month", "topic", "choice", F.col("n").alias("followed_trips"), F.col("mean").alias("followed_earnings"))
    return (months.join(advised, "learned").join(followed, ["source_month", "topic", "choice"], "left")
            .select("source_month", "topic", "choice", F.coalesce("followed_trips", F.lit(0)).alias("followed_trips"), "followed_earnings", "all_earnings",
                    (F.col("followed_earnings") - F.col("all_earnings")).alias("gain")))
