"""DuckDB SQL that states what each job returns, for checking the jobs.

Each constant is a complete DuckDB query over the source tables registered as
views under their own names (``trip_records``, ``legacy_trips``,
``zone_lookup_lines``, ``load_log``). The tests run a job and its SQL on the
same tables and compare the rows. The SQL is written independently of the
Spark code: it parses the zone file with a regular expression, picks the
latest delivery with a grouped maximum and counts whole minutes from epoch
microseconds.
"""

from __future__ import annotations


def _r(expr: str, places: int = 2) -> str:
    """Round half away from zero through a decimal, as a double; NaN and
    infinities pass through."""
    return (f"CASE WHEN {_nan(expr)} OR isinf({expr}) THEN {expr} "
            f"ELSE CAST(round(CAST({expr} AS DECIMAL(38,10)), {places}) AS DOUBLE) END")


def _nan(expr: str) -> str:
    """NaN test by text form: DuckDB's isnan() can trust Parquet column
    statistics, which leave NaN out, and answer false."""
    return f"(CAST({expr} AS VARCHAR) IN ('nan', '-nan'))"


def _positive(col: str) -> str:
    """Positive and not NaN; null gives null."""
    return f"({col} > 0 AND NOT {_nan(col)})"


def _unquote(field: str) -> str:
    return (f"CASE WHEN {field} = '' THEN NULL "
            f"WHEN {field}[1] = '\"' THEN replace({field}[2:-2], '\"\"', '\"') ELSE {field} END")


_TRIP_SELECT = """
    SELECT source_file, CAST(delivered_at AS TIMESTAMP) AS delivered_at,
           CAST(VendorID AS BIGINT) AS VendorID,
           CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
           CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE) AS passenger_count,
           CAST(trip_distance AS DOUBLE) AS trip_distance,
           CAST(PULocationID AS BIGINT) AS PULocationID,
           CAST(DOLocationID AS BIGINT) AS DOLocationID,
           CAST(payment_type AS BIGINT) AS payment_type,
           CAST(fare_amount AS DOUBLE) AS fare_amount,
           CAST(tip_amount AS DOUBLE) AS tip_amount,
           CAST(total_amount AS DOUBLE) AS total_amount
    FROM {table}"""

_FIELD = r'("(?:[^"]|"")*"|[^,]*)'

# Shared layers: raw rows, bronze, zones and silver as common table expressions.
LAYERS = f"""
WITH raw_rows AS ({_TRIP_SELECT.format(table='trip_records')}
    UNION ALL {_TRIP_SELECT.format(table='legacy_trips')}
),
monthly_rows AS (
    SELECT * FROM raw_rows WHERE source_file GLOB 'yellow_tripdata_*.parquet'
),
latest_delivery AS (
    SELECT source_file, max(delivered_at) AS delivered_at FROM monthly_rows GROUP BY source_file
),
bronze AS (
    SELECT nullif(regexp_extract(r.source_file, '(\\d{{4}}-\\d{{2}})', 1), '') AS source_month,
           r.VendorID, r.tpep_pickup_datetime, r.tpep_dropoff_datetime, r.passenger_count,
           r.trip_distance, r.PULocationID, r.DOLocationID, r.payment_type, r.fare_amount,
           r.tip_amount, r.total_amount, CAST(r.tpep_pickup_datetime AS DATE) AS pickup_date
    FROM monthly_rows r
    JOIN latest_delivery l ON r.source_file = l.source_file AND r.delivered_at = l.delivered_at
),
zone_fields AS (
    SELECT regexp_extract(line, '^(\\d+),{_FIELD},{_FIELD},{_FIELD}$', ['id', 'b', 'z', 's']) AS f
    FROM zone_lookup_lines WHERE line_no <> 1
),
zones AS (
    SELECT CAST(f.id AS BIGINT) AS LocationID, {_unquote('f.b')} AS Borough,
           {_unquote('f.z')} AS Zone, {_unquote('f.s')} AS service_zone
    FROM zone_fields
),
kept AS (
    SELECT * FROM bronze
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND {_positive('trip_distance')} AND {_positive('fare_amount')}
),
silver AS (
    SELECT CAST(b.VendorID AS VARCHAR) || '_' || strftime(b.tpep_pickup_datetime, '%Y%m%d%H%M%S') AS trip_id,
           b.tpep_pickup_datetime AS pickup_datetime, b.tpep_dropoff_datetime AS dropoff_datetime,
           CAST(hour(b.tpep_pickup_datetime) AS BIGINT) AS pickup_hour, b.pickup_date,
           pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone,
           pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough,
           b.passenger_count, b.trip_distance,
           CAST(trunc((epoch_us(b.tpep_dropoff_datetime) - epoch_us(b.tpep_pickup_datetime)) / 60000000.0) AS BIGINT)
               AS trip_duration_minutes,
           b.fare_amount, b.tip_amount, b.total_amount AS total_earnings, b.payment_type,
           b.source_month
    FROM kept b
    LEFT JOIN zones pz ON b.PULocationID = pz.LocationID
    LEFT JOIN zones dz ON b.DOLocationID = dz.LocationID
),
plausible AS (
    SELECT * FROM silver WHERE trip_duration_minutes BETWEEN 1 AND 120
)
"""

SILVER_COLUMNS = """trip_id, pickup_datetime, dropoff_datetime, pickup_hour, pickup_date, pickup_zone,
    dropoff_zone, pickup_borough, dropoff_borough, passenger_count, trip_distance,
    trip_duration_minutes, fare_amount, tip_amount, total_earnings, payment_type"""

BRONZE_COLUMNS = """source_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
    passenger_count, trip_distance, PULocationID, DOLocationID, payment_type, fare_amount,
    tip_amount, total_amount, pickup_date"""

_HOURLY = f"""count(*) AS trips, {_r('avg(total_earnings)')} AS avg_fare,
    {_r('avg(trip_duration_minutes)', 1)} AS avg_duration_min,
    {_r('avg(total_earnings) / (avg(trip_duration_minutes) / 60.0)')} AS effective_hourly_rate"""

_ROUTE = f"""count(*) AS trips, {_r('avg(total_earnings)')} AS avg_earnings,
    {_r('avg(tip_amount)')} AS avg_tip, {_r('avg(trip_distance)', 1)} AS avg_miles,
    {_r('avg(total_earnings) / (avg(trip_duration_minutes) / 60.0)')} AS hourly_rate"""

INGEST_MONTHLY_TRIPS = LAYERS + f"SELECT {BRONZE_COLUMNS} FROM bronze"

INGEST_ZONE_LOOKUP = LAYERS + "SELECT LocationID, Borough, Zone, service_zone FROM zones"

CLEAN_TRIPS = LAYERS + f"SELECT {SILVER_COLUMNS} FROM silver"

# The staged run returns the stored silver, which equals the cleaned trips.
RUN_EARNINGS_STAGES = CLEAN_TRIPS

REPLACE_MONTHS = LAYERS + f"SELECT {SILVER_COLUMNS}, source_month FROM silver"

CLEAN_TRIPS_VALID_PASSENGERS = LAYERS + f"""
SELECT {SILVER_COLUMNS} FROM silver
WHERE passenger_count IS NULL OR passenger_count BETWEEN 1 AND 6"""

TRIPS_BETWEEN_DATES = LAYERS + f"""
SELECT {SILVER_COLUMNS} FROM silver WHERE pickup_date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'"""

EARNINGS_BY_ZONE = LAYERS + f"""
SELECT pickup_zone, pickup_borough, count(*) AS trips,
       {_r('sum(total_earnings)')} AS total_revenue, {_r('avg(total_earnings)')} AS avg_earnings,
       {_r('avg(trip_distance)')} AS avg_distance, {_r('avg(tip_amount)')} AS avg_tip
FROM silver WHERE pickup_zone IS NOT NULL
GROUP BY pickup_zone, pickup_borough
ORDER BY total_revenue DESC NULLS LAST, pickup_zone ASC NULLS LAST, pickup_borough ASC NULLS LAST
LIMIT 20"""

EARNINGS_BY_HOUR = LAYERS + f"""
SELECT pickup_hour, count(*) AS trips, {_r('sum(total_earnings)')} AS total_revenue,
       {_r('avg(total_earnings)')} AS avg_earnings, {_r('avg(trip_distance)')} AS avg_distance,
       {_r('avg(trip_duration_minutes)')} AS avg_duration_min
FROM silver GROUP BY pickup_hour ORDER BY pickup_hour"""

_BAND = """CASE WHEN trip_distance <= 1 THEN '0-1 miles' WHEN trip_distance <= 2 THEN '1-2 miles'
    WHEN trip_distance <= 5 THEN '2-5 miles' WHEN trip_distance <= 10 THEN '5-10 miles'
    ELSE '10+ miles' END"""

_BAND_ORDER = """CASE distance_range WHEN '0-1 miles' THEN 1 WHEN '1-2 miles' THEN 2
    WHEN '2-5 miles' THEN 3 WHEN '5-10 miles' THEN 4 ELSE 5 END"""

_DISTANCE = f"""
SELECT {_BAND} AS distance_range, count(*) AS trips, {_r('sum(total_earnings)')} AS total_revenue,
       {_r('avg(total_earnings)')} AS avg_earnings, {_r('sum(trip_distance)')} AS total_distance,
       {_r('avg(total_earnings) / avg(trip_distance)')} AS revenue_per_mile
FROM silver GROUP BY 1"""

TRIP_DISTANCE_ANALYSIS = LAYERS + f", d AS ({_DISTANCE}) SELECT * FROM d ORDER BY {_BAND_ORDER}"

DISTANCE_BAND_SHARE = LAYERS + f""", d AS ({_DISTANCE})
SELECT *, {_r('100.0 * trips / sum(trips) OVER ()', 1)} AS pct_of_total FROM d ORDER BY {_BAND_ORDER}"""


def _payment(labels: str) -> str:
    return f"""
SELECT CASE {labels} END AS payment_method, count(*) AS trips,
       {_r('sum(total_earnings)')} AS total_revenue, {_r('avg(total_earnings)')} AS avg_earnings,
       {_r('avg(tip_amount)')} AS avg_tip,
       {_r('100.0 * avg(tip_amount) / nullif(avg(total_earnings), 0)')} AS tip_percentage
FROM silver GROUP BY payment_type"""


_FIVE_LABELS = ("WHEN payment_type = 1 THEN 'Credit Card' WHEN payment_type = 2 THEN 'Cash' "
                "WHEN payment_type = 3 THEN 'No Charge' WHEN payment_type = 4 THEN 'Dispute' ELSE 'Unknown'")
_THREE_LABELS = "WHEN payment_type = 1 THEN 'Credit Card' WHEN payment_type = 2 THEN 'Cash' ELSE 'Other'"

PAYMENT_TYPE_ANALYSIS = LAYERS + _payment(_FIVE_LABELS) + " ORDER BY total_revenue DESC NULLS LAST"
PAYMENT_THREE_WAY = LAYERS + _payment(_THREE_LABELS) + " ORDER BY total_revenue DESC NULLS LAST"
PAYMENT_METHOD_SHARE = LAYERS + f""", p AS ({_payment(_FIVE_LABELS)})
SELECT *, {_r('100.0 * trips / sum(trips) OVER ()', 1)} AS pct_of_total FROM p
ORDER BY total_revenue DESC NULLS LAST"""

HOURLY_RATE_BY_ZONE = LAYERS + f"""
SELECT pickup_zone, pickup_borough, {_HOURLY}, {_r('avg(tip_amount)')} AS avg_tip
FROM plausible WHERE pickup_zone IS NOT NULL
GROUP BY pickup_zone, pickup_borough HAVING count(*) >= 1000
ORDER BY effective_hourly_rate DESC NULLS LAST, pickup_zone NULLS LAST, pickup_borough NULLS LAST
LIMIT 15"""

HOURLY_RATE_BY_ZONE_FOR_DATES = LAYERS + f"""
SELECT pickup_zone, pickup_borough, {_HOURLY}, {_r('avg(tip_amount)')} AS avg_tip
FROM plausible WHERE pickup_zone IS NOT NULL
  AND pickup_date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
GROUP BY pickup_zone, pickup_borough HAVING count(*) >= 1000
ORDER BY effective_hourly_rate DESC NULLS LAST, pickup_zone NULLS LAST, pickup_borough NULLS LAST
LIMIT 15"""

HOURLY_RATE_BY_ZONE_PER_MONTH = LAYERS + f""", g AS (
    SELECT strftime(pickup_date, '%Y-%m') AS pickup_month, pickup_zone, pickup_borough, {_HOURLY},
           {_r('avg(tip_amount)')} AS avg_tip
    FROM plausible WHERE pickup_zone IS NOT NULL
    GROUP BY 1, 2, 3 HAVING count(*) >= 1000
)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pickup_month ORDER BY effective_hourly_rate DESC NULLS LAST,
                                 pickup_zone NULLS LAST, pickup_borough NULLS LAST) AS rn FROM g)
WHERE rn <= 15"""

HOURLY_RATE_BY_ROUTE = LAYERS + f"""
SELECT pickup_zone, dropoff_zone, {_HOURLY}
FROM plausible WHERE pickup_zone IS NOT NULL
GROUP BY pickup_zone, dropoff_zone HAVING count(*) >= 100
ORDER BY effective_hourly_rate DESC NULLS LAST, pickup_zone NULLS LAST, dropoff_zone NULLS LAST
LIMIT 15"""

HOURLY_RATE_ZONE_TO_BOROUGH = LAYERS + f"""
SELECT pickup_zone, dropoff_borough, {_HOURLY}
FROM plausible WHERE pickup_zone IS NOT NULL
GROUP BY pickup_zone, dropoff_borough HAVING count(*) >= 100
ORDER BY effective_hourly_rate DESC NULLS LAST, pickup_zone NULLS LAST, dropoff_borough NULLS LAST
LIMIT 15"""

UNDERSERVED_ROUTES = LAYERS + f"""
SELECT pickup_zone, dropoff_zone, {_ROUTE}
FROM plausible WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
GROUP BY pickup_zone, dropoff_zone
HAVING count(*) BETWEEN 100 AND 2000 AND avg(total_earnings) > 30
ORDER BY hourly_rate DESC NULLS LAST, pickup_zone, dropoff_zone
LIMIT 15"""

UNDERSERVED_ROUTES_FOR_DATES = LAYERS + f"""
SELECT pickup_zone, dropoff_zone, {_ROUTE}
FROM plausible WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
  AND pickup_date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
GROUP BY pickup_zone, dropoff_zone
HAVING count(*) BETWEEN 100 AND 2000 AND avg(total_earnings) > 30
ORDER BY hourly_rate DESC NULLS LAST, pickup_zone, dropoff_zone
LIMIT 15"""


def _routes_per_month(lo: int, hi: int) -> str:
    return LAYERS + f""", g AS (
    SELECT strftime(pickup_date, '%Y-%m') AS pickup_month, pickup_zone, dropoff_zone, {_ROUTE}
    FROM plausible WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
    GROUP BY 1, 2, 3 HAVING count(*) BETWEEN {lo} AND {hi} AND avg(total_earnings) > 30
)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pickup_month ORDER BY hourly_rate DESC NULLS LAST,
                                 pickup_zone, dropoff_zone) AS rn FROM g)
WHERE rn <= 15"""


UNDERSERVED_ROUTES_PER_MONTH = _routes_per_month(100, 2000)
RARE_ROUTES_BY_MONTH = _routes_per_month(1, 99)

ROUTE_VOLUME_DISTRIBUTION = LAYERS + """, r AS (
    SELECT pickup_zone, dropoff_zone, count(*) AS trips, avg(total_earnings) AS mean_e
    FROM plausible WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL GROUP BY 1, 2
), b AS (
    SELECT CASE WHEN trips < 100 THEN 'under' WHEN trips <= 2000 THEN 'within' ELSE 'over' END AS band,
           trips, mean_e FROM r
), names AS (SELECT * FROM (VALUES ('under'), ('within'), ('over')) t(band))
SELECT n.band, CAST(count(b.band) AS BIGINT) AS n_routes,
       CAST(count(*) FILTER (WHERE b.mean_e > 30) AS BIGINT) AS n_well_paid,
       CAST(coalesce(sum(b.trips), 0) AS BIGINT) AS n_trips
FROM names n LEFT JOIN b ON n.band = b.band GROUP BY n.band"""

DAY_OF_WEEK_ANALYSIS = LAYERS + f"""
SELECT dayname(pickup_date) AS day_name, CAST(dayofweek(pickup_date) + 1 AS BIGINT) AS day_num,
       count(*) AS trips, {_r('sum(total_earnings)')} AS total_revenue,
       {_r('avg(total_earnings)')} AS avg_earnings, {_r('avg(tip_amount)')} AS avg_tip,
       {_r('avg(trip_distance)')} AS avg_distance
FROM silver GROUP BY 1, 2 ORDER BY day_num"""

DAILY_EARNINGS = LAYERS + f"""
SELECT pickup_date, count(*) AS trips, {_r('sum(total_earnings)')} AS total_revenue,
       {_r('avg(total_earnings)')} AS avg_earnings, {_r('avg(tip_amount)')} AS avg_tip
FROM silver GROUP BY pickup_date ORDER BY pickup_date"""

MONTHLY_EARNINGS_TREND = LAYERS + f"""
SELECT strftime(pickup_date, '%Y-%m') AS pickup_month, count(*) AS trips,
       {_r('sum(total_earnings)')} AS total_revenue, {_r('avg(total_earnings)')} AS avg_earnings,
       {_r('avg(tip_amount)')} AS avg_tip, {_r('avg(trip_distance)')} AS avg_distance
FROM silver GROUP BY 1 ORDER BY 1"""

EARNINGS_BY_WEEKDAY_HOUR = LAYERS + f"""
SELECT CAST(dayofweek(pickup_date) + 1 AS BIGINT) AS day_num, dayname(pickup_date) AS day_name,
       pickup_hour, count(*) AS trips, {_r('sum(total_earnings)')} AS total_revenue,
       {_r('avg(total_earnings)')} AS avg_earnings, {_r('avg(trip_duration_minutes)')} AS avg_duration_min
FROM silver GROUP BY 1, 2, 3 ORDER BY 1, 3"""

EARNINGS_BY_BOROUGH = LAYERS + f"""
SELECT pickup_borough, count(*) AS trips, {_r('sum(total_earnings)')} AS total_revenue,
       {_r('avg(total_earnings)')} AS avg_earnings, {_r('avg(tip_amount)')} AS avg_tip,
       {_r('avg(trip_distance)')} AS avg_distance
FROM silver GROUP BY pickup_borough ORDER BY total_revenue DESC NULLS LAST, pickup_borough NULLS LAST"""

EARNINGS_BY_ZONE_HOUR = LAYERS + f"""
SELECT pickup_zone, pickup_borough, pickup_hour, count(*) AS trips,
       {_r('sum(total_earnings)')} AS total_revenue, {_r('avg(total_earnings)')} AS avg_earnings,
       {_r('avg(tip_amount)')} AS avg_tip
FROM silver WHERE pickup_zone IS NOT NULL GROUP BY 1, 2, 3"""

TIP_PERCENTAGE_BY_ZONE = LAYERS + f"""
SELECT pickup_zone, pickup_borough, count(*) AS trips, {_r('avg(tip_amount)')} AS avg_tip,
       {_r('100.0 * avg(tip_amount) / nullif(avg(total_earnings), 0)')} AS tip_percentage
FROM silver WHERE pickup_zone IS NOT NULL AND payment_type = 1
GROUP BY 1, 2 ORDER BY tip_percentage DESC NULLS LAST, pickup_zone NULLS LAST, pickup_borough NULLS LAST"""

DURATION_CLASS_COUNTS = LAYERS + """
SELECT strftime(pickup_date, '%Y-%m') AS pickup_month,
       CASE WHEN trip_duration_minutes < 0 THEN 'negative' WHEN trip_duration_minutes = 0 THEN 'zero'
            WHEN trip_duration_minutes <= 120 THEN 'plausible' ELSE 'long' END AS duration_class,
       count(*) AS n_rows
FROM silver GROUP BY 1, 2"""

TRIP_ID_COLLISIONS = LAYERS + """
SELECT trip_id, count(*) AS n_rows, count(DISTINCT pickup_zone) AS n_distinct_pickup_zones
FROM silver WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1"""

ZONE_SCORECARD = LAYERS + f""", top AS (
    SELECT pickup_zone, pickup_borough, count(*) AS trips,
           {_r('sum(total_earnings)')} AS total_revenue, {_r('avg(total_earnings)')} AS avg_earnings,
           {_r('avg(trip_distance)')} AS avg_distance, {_r('avg(tip_amount)')} AS avg_tip
    FROM silver WHERE pickup_zone IS NOT NULL GROUP BY 1, 2
    ORDER BY total_revenue DESC NULLS LAST, pickup_zone NULLS LAST, pickup_borough NULLS LAST LIMIT 20
), rate AS (
    SELECT pickup_zone, pickup_borough, {_HOURLY}
    FROM plausible WHERE pickup_zone IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 1000
    ORDER BY effective_hourly_rate DESC NULLS LAST, pickup_zone NULLS LAST, pickup_borough NULLS LAST LIMIT 15
)
SELECT top.*, rate.effective_hourly_rate FROM top
LEFT JOIN rate ON top.pickup_zone = rate.pickup_zone
              AND top.pickup_borough IS NOT DISTINCT FROM rate.pickup_borough
ORDER BY top.total_revenue DESC NULLS LAST, top.pickup_zone NULLS LAST, top.pickup_borough NULLS LAST"""


def _best_worst(report: str, key: str, ties: str, out_key: str | None = None) -> str:
    out_key = out_key or key
    return LAYERS + f""", rep AS ({report}), q AS (SELECT * FROM rep WHERE avg_earnings IS NOT NULL),
b AS (SELECT {key} AS k, avg_earnings AS m FROM q ORDER BY avg_earnings DESC, {ties} LIMIT 1),
w AS (SELECT {key} AS k, avg_earnings AS m FROM q ORDER BY avg_earnings ASC, {ties} LIMIT 1)
SELECT 'best' AS position, b.k AS {out_key}, b.m AS avg_earnings,
       {_r('b.m - w.m')} AS gap, {_r('100.0 * (b.m - w.m) / nullif(w.m, 0)')} AS premium_pct FROM b, w
UNION ALL
SELECT 'worst', w.k, w.m, {_r('b.m - w.m')}, {_r('100.0 * (b.m - w.m) / nullif(w.m, 0)')} FROM b, w"""


_HOUR_REPORT = f"""SELECT pickup_hour, {_r('avg(total_earnings)')} AS avg_earnings FROM silver GROUP BY 1"""
_DAY_REPORT = f"""SELECT CAST(dayofweek(pickup_date) + 1 AS BIGINT) AS day_num,
    {_r('avg(total_earnings)')} AS avg_earnings FROM silver GROUP BY 1"""
_BAND_REPORT = f"""SELECT {_BAND} AS distance_range, {_r('avg(total_earnings)')} AS avg_earnings
    FROM silver GROUP BY 1"""
_PAY_REPORT = f"""SELECT CASE {_THREE_LABELS} END AS payment_method, count(*) AS trips,
    {_r('avg(total_earnings)')} AS avg_earnings FROM silver GROUP BY payment_type"""

BEST_AND_WORST_HOUR = _best_worst(_HOUR_REPORT, "pickup_hour", "pickup_hour")
BEST_AND_WORST_DAY = _best_worst(_DAY_REPORT, "day_num", "day_num")
BEST_AND_WORST_DISTANCE_BAND = _best_worst(_BAND_REPORT, "distance_range", "distance_range")
BEST_AND_WORST_PAYMENT = _best_worst(_PAY_REPORT, "payment_method", "payment_method, trips DESC")

QUALITY_PROFILE = LAYERS + """, codes AS (SELECT DISTINCT LocationID FROM zones WHERE LocationID IS NOT NULL),
flags AS (
    SELECT b.*,
           b.PULocationID IS NULL OR b.PULocationID NOT IN (SELECT LocationID FROM codes)
        OR b.DOLocationID IS NULL OR b.DOLocationID NOT IN (SELECT LocationID FROM codes) AS unmapped,
           (b.tpep_pickup_datetime IS NOT NULL AND b.tpep_dropoff_datetime IS NOT NULL
            AND coalesce(""" + _positive("b.trip_distance") + """, false)
            AND coalesce(""" + _positive("b.fare_amount") + """, false)) AS ok
    FROM bronze b
), c AS (
    SELECT count(*) AS total,
      count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup,
      count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS null_dropoff,
      count(*) FILTER (WHERE NOT coalesce(""" + _positive("trip_distance") + """, false)) AS bad_distance,
      count(*) FILTER (WHERE NOT coalesce(""" + _positive("fare_amount") + """, false)) AS bad_fare,
      count(*) FILTER (WHERE passenger_count < 1 OR passenger_count > 6) AS bad_passenger_count,
      count(*) FILTER (WHERE unmapped) AS unmapped_zone,
      count(*) FILTER (WHERE NOT ok) AS dropped,
      count(*) FILTER (WHERE ok) AS kept
    FROM flags
)
SELECT issue, n_rows, """ + _r("100.0 * n_rows / total") + """ AS pct FROM (
  UNPIVOT c ON null_pickup, null_dropoff, bad_distance, bad_fare, bad_passenger_count,
     unmapped_zone, dropped, kept INTO NAME issue VALUE n_rows)"""

REJECTED_TRIPS = LAYERS + f"""
SELECT {BRONZE_COLUMNS},
  CASE WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup'
       WHEN tpep_dropoff_datetime IS NULL THEN 'null_dropoff'
       WHEN NOT coalesce({_positive('trip_distance')}, false) THEN 'bad_distance'
       ELSE 'bad_fare' END AS reason
FROM bronze
WHERE NOT (tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
           AND coalesce({_positive('trip_distance')}, false)
           AND coalesce({_positive('fare_amount')}, false))"""

STRAY_DATE_ROWS = LAYERS + """
SELECT source_month, pickup_date, count(*) AS n_rows, sum(total_amount) AS total_amount_sum
FROM bronze WHERE pickup_date IS NOT NULL AND strftime(pickup_date, '%Y-%m') <> source_month
GROUP BY 1, 2"""

BRONZE_ROWS_PER_DAY = LAYERS + "SELECT source_month, pickup_date, count(*) AS n_rows FROM bronze GROUP BY 1, 2"

REPEATED_RAW_ROWS = LAYERS + f"""
SELECT {BRONZE_COLUMNS}, count(*) AS n_copies FROM bronze
GROUP BY ALL HAVING count(*) > 1"""

UNMAPPED_LOCATION_IDS = LAYERS + """, used AS (
    SELECT 'pickup' AS role, PULocationID AS location_id FROM bronze
    UNION ALL SELECT 'dropoff', DOLocationID FROM bronze
)
SELECT role, location_id, count(*) AS n_rows FROM used
WHERE location_id IS NULL OR location_id NOT IN (SELECT LocationID FROM zones WHERE LocationID IS NOT NULL)
GROUP BY 1, 2"""

ZONE_NAME_COLLISIONS = LAYERS + """
SELECT Zone AS zone, CAST(count(DISTINCT LocationID) AS BIGINT) AS n_codes,
       list_sort(list(DISTINCT LocationID)) AS location_ids
FROM zones WHERE Zone IS NOT NULL AND LocationID IS NOT NULL
GROUP BY Zone HAVING count(DISTINCT LocationID) > 1"""

DUPLICATE_ZONE_CODES = LAYERS + """
SELECT LocationID, count(*) AS n_lines, list(Zone ORDER BY Zone ASC NULLS LAST) AS zones
FROM zones WHERE LocationID IS NOT NULL GROUP BY LocationID HAVING count(*) > 1"""

CORRECTED_MONTH_CHANGES = LAYERS + """, ranked AS (
    SELECT source_file, delivered_at,
           row_number() OVER (PARTITION BY source_file ORDER BY delivered_at DESC) AS rn,
           count(*) OVER (PARTITION BY source_file) AS n
    FROM (SELECT DISTINCT source_file, delivered_at FROM monthly_rows)
), pair AS (SELECT source_file, delivered_at, rn = 1 AS after FROM ranked WHERE n > 1 AND rn <= 2),
rows_ AS (
    SELECT r.*, CAST(r.tpep_pickup_datetime AS DATE) AS pickup_date, p.after
    FROM raw_rows r JOIN pair p ON r.source_file = p.source_file AND r.delivered_at = p.delivered_at
), per_row AS (
    SELECT source_file, pickup_date, count(*) FILTER (WHERE NOT after) AS nb, count(*) FILTER (WHERE after) AS na
    FROM rows_
    GROUP BY source_file, pickup_date, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
             passenger_count, trip_distance, PULocationID, DOLocationID, payment_type, fare_amount,
             tip_amount, total_amount
), per_day AS (
    SELECT source_file, pickup_date, CAST(sum(nb) AS BIGINT) AS rows_before, CAST(sum(na) AS BIGINT) AS rows_after,
           CAST(sum(greatest(nb - na, 0)) AS BIGINT) AS removed, CAST(sum(greatest(na - nb, 0)) AS BIGINT) AS added
    FROM per_row GROUP BY 1, 2
)
SELECT * FROM per_day WHERE removed > 0 OR added > 0"""

MONTHLY_FILE_INVENTORY = LAYERS + """, d AS (
    SELECT source_file, delivered_at, count(*) AS rows,
           count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickups
    FROM raw_rows GROUP BY 1, 2
)
SELECT source_file, delivered_at, source_file GLOB 'yellow_tripdata_*.parquet' AS is_monthly,
       CASE WHEN source_file GLOB 'yellow_tripdata_*.parquet'
            THEN nullif(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1), '') END AS source_month,
       source_file GLOB 'yellow_tripdata_*.parquet'
           AND delivered_at = max(delivered_at) OVER (PARTITION BY source_file) AS is_current,
       rows, null_pickups
FROM d"""

LOAD_RUN_STATUS = """
SELECT run_id, count(*) AS files,
       count(*) FILTER (WHERE status = 'succeeded') AS succeeded,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'started') AS unfinished,
       min(started_at) AS started_at,
       CASE WHEN count(*) FILTER (WHERE finished_at IS NULL) = 0 THEN max(finished_at) END AS finished_at,
       CAST(sum(rows_written) AS BIGINT) AS rows_written
FROM load_log GROUP BY run_id"""

RESUME_INGEST_AFTER_STOP = LAYERS + """, d AS (
    SELECT source_file, delivered_at, count(*) AS rows FROM monthly_rows GROUP BY 1, 2
), latest AS (
    SELECT * FROM d WHERE delivered_at = (SELECT max(delivered_at) FROM d d2 WHERE d2.source_file = d.source_file)
)
SELECT source_file, nullif(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1), '') AS source_month,
       delivered_at, rows
FROM latest
WHERE NOT EXISTS (SELECT 1 FROM load_log g WHERE g.status = 'succeeded'
                  AND g.source_file = latest.source_file AND g.delivered_at = latest.delivered_at)"""


HEADLINE_ADVICE = LAYERS + f""", hour AS (
    SELECT 'hour' AS topic, CAST(pickup_hour AS VARCHAR) AS choice, 'avg_earnings' AS measure,
           avg_earnings AS value
    FROM ({_HOUR_REPORT}) WHERE avg_earnings IS NOT NULL
    ORDER BY avg_earnings DESC, pickup_hour LIMIT 1
), day AS (
    SELECT 'day', day_name, 'avg_earnings', avg_earnings
    FROM (SELECT dayname(pickup_date) AS day_name, dayofweek(pickup_date) + 1 AS day_num,
                 {_r('avg(total_earnings)')} AS avg_earnings FROM silver GROUP BY 1, 2)
    WHERE avg_earnings IS NOT NULL ORDER BY avg_earnings DESC, day_num LIMIT 1
), payment AS (
    SELECT 'payment', payment_method, 'avg_earnings', avg_earnings
    FROM ({_PAY_REPORT}) WHERE avg_earnings IS NOT NULL
    ORDER BY avg_earnings DESC, payment_method, trips DESC LIMIT 1
), route AS (
    SELECT 'route', coalesce(pickup_zone, '') || ' -> ' || coalesce(dropoff_zone, ''),
           'effective_hourly_rate', effective_hourly_rate
    FROM (SELECT pickup_zone, dropoff_zone, {_HOURLY}
          FROM plausible WHERE pickup_zone IS NOT NULL
          GROUP BY pickup_zone, dropoff_zone HAVING count(*) >= 100)
    ORDER BY effective_hourly_rate DESC NULLS LAST, pickup_zone NULLS LAST, dropoff_zone NULLS LAST LIMIT 1
), distance AS (
    SELECT 'distance', distance_range, 'pct_of_total', pct_of_total
    FROM (SELECT distance_range, trips, {_r('100.0 * trips / sum(trips) OVER ()', 1)} AS pct_of_total
          FROM ({_DISTANCE}))
    ORDER BY trips DESC, {_BAND_ORDER} LIMIT 1
), zone AS (
    SELECT 'zone', pickup_zone, 'total_revenue', total_revenue
    FROM (SELECT pickup_zone, pickup_borough, {_r('sum(total_earnings)')} AS total_revenue
          FROM silver WHERE pickup_zone IS NOT NULL GROUP BY 1, 2)
    ORDER BY total_revenue DESC NULLS LAST, pickup_zone NULLS LAST, pickup_borough NULLS LAST LIMIT 1
)
SELECT * FROM hour UNION ALL SELECT * FROM day UNION ALL SELECT * FROM payment
UNION ALL SELECT * FROM route UNION ALL SELECT * FROM distance UNION ALL SELECT * FROM zone"""

FILE_SCHEMA_CHECK = """
WITH layout AS (
    SELECT table_name AS layout, lower(column_name) AS col,
           CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END
               AS found_type
    FROM information_schema.columns WHERE table_name IN ('trip_records', 'legacy_trips')
), wanted(column_name, want) AS (VALUES
    ('VendorID', 'bigint'), ('tpep_pickup_datetime', 'timestamp_ntz'),
    ('tpep_dropoff_datetime', 'timestamp_ntz'), ('passenger_count', 'double'),
    ('trip_distance', 'double'), ('PULocationID', 'bigint'), ('DOLocationID', 'bigint'),
    ('payment_type', 'bigint'), ('fare_amount', 'double'), ('tip_amount', 'double'),
    ('total_amount', 'double')
), deliveries AS (
    SELECT DISTINCT source_file, delivered_at, 'trip_records' AS layout FROM trip_records
    WHERE source_file GLOB 'yellow_tripdata_*.parquet'
    UNION ALL
    SELECT DISTINCT source_file, delivered_at, 'legacy_trips' FROM legacy_trips
    WHERE source_file GLOB 'yellow_tripdata_*.parquet'
), current_files AS (
    SELECT source_file, layout FROM deliveries d
    WHERE delivered_at = (SELECT max(delivered_at) FROM deliveries d2 WHERE d2.source_file = d.source_file)
)
SELECT c.source_file, w.column_name, l.found_type,
       CASE WHEN l.found_type IS NULL THEN 'missing' WHEN l.found_type = w.want THEN 'ok'
            WHEN (l.found_type = 'int' AND w.want IN ('bigint', 'double'))
              OR (l.found_type = 'bigint' AND w.want = 'double') THEN 'widen'
            ELSE 'invalid' END AS status
FROM current_files c CROSS JOIN wanted w
LEFT JOIN layout l ON l.layout = c.layout AND l.col = lower(w.column_name)"""

_PAID = f"""
SELECT * FROM plausible WHERE total_earnings IS NOT NULL AND NOT {_nan('total_earnings')}"""

START_ZONE_VALUE = LAYERS.replace("WITH ", "WITH RECURSIVE ", 1) + f""", paid AS ({_PAID} AND pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL),
routes AS (SELECT pickup_zone AS a, dropoff_zone AS b, count(*) AS n FROM paid GROUP BY 1, 2),
own AS (SELECT pickup_zone AS a, count(*) AS trips, avg(total_earnings) AS e, avg(trip_duration_minutes) AS m FROM paid GROUP BY 1),
-- The chance of being in a zone before each trip, for every start.
chance AS (
    SELECT a AS start, a AS zone, 1 AS trip, 1.0::DOUBLE AS p FROM own
    UNION ALL
    SELECT start, b, trip + 1, sum(p * n / trips) FROM (
        SELECT c.start, r.b, c.trip, c.p, r.n, o.trips FROM chance c JOIN routes r ON c.zone = r.a JOIN own o ON o.a = r.a JOIN own q ON q.a = r.b WHERE c.trip < 10)
    GROUP BY 1, 2, 3
)
SELECT start AS pickup_zone, any_value(s.trips) AS trips, sum(p * own.e) AS expected_earnings, sum(p * own.m) AS expected_minutes,
       60 * sum(p * own.e) / sum(p * own.m) AS expected_hourly_rate
FROM chance JOIN own ON zone = own.a JOIN own s ON s.a = start GROUP BY 1"""

STEADY_PICKUP_ZONES = LAYERS + """, service AS (
    SELECT * FROM silver WHERE strftime(pickup_date, '%Y-%m') IN (SELECT source_month FROM bronze)
), days AS (SELECT DISTINCT pickup_date FROM service),
zones_seen AS (SELECT DISTINCT pickup_zone, pickup_borough FROM service WHERE pickup_zone IS NOT NULL),
grid AS (
    SELECT z.pickup_zone, z.pickup_borough, d.pickup_date, count(s.pickup_date) AS n
    FROM zones_seen z CROSS JOIN days d LEFT JOIN service s
      ON s.pickup_zone = z.pickup_zone AND s.pickup_borough IS NOT DISTINCT FROM z.pickup_borough AND s.pickup_date = d.pickup_date
    GROUP BY 1, 2, 3
)
SELECT pickup_zone, pickup_borough, CAST(sum(n) AS BIGINT) AS trips, avg(n) AS trips_per_day, count_if(n = 0) AS idle_days, stddev_pop(n) / avg(n) AS variation
FROM grid GROUP BY 1, 2"""

_RAW = """
WITH rows_read AS (
    SELECT * FROM (SELECT * FROM trip_records UNION ALL BY NAME SELECT * FROM legacy_trips)
    WHERE source_file GLOB 'yellow_tripdata_*.parquet'
), latest AS (
    SELECT *, regexp_extract(source_file, '\\d{4}-\\d{2}') AS source_month FROM rows_read
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY source_file)
)"""

_PARTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee")

FARE_COMPONENT_CHECK = _RAW + f""", gaps AS (
    SELECT source_month, CASE WHEN {' OR '.join(f"{c} IS NULL OR {_nan(c)}" for c in ('total_amount', *_PARTS))} THEN NULL
           ELSE {_r('(total_amount - (' + ' + '.join(_PARTS) + '))')} END AS gap FROM latest
)
SELECT source_month, count(*) AS n_rows, count_if(gap IS NULL) AS unclear, count_if(gap = 0) AS agree, count_if(gap <> 0) AS differ,
       {_r('coalesce(sum(gap), 0)')} AS gap_sum, CASE WHEN count(gap) > 0 THEN 100.0 * count_if(gap <> 0) / count(gap) END AS differ_pct
FROM gaps GROUP BY 1"""

_MINUTES = "trunc((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0)"

AIRPORT_TRIP_EARNINGS = LAYERS + f""", coded AS (
    SELECT z.Zone AS pickup_zone, z.Borough AS pickup_borough, t.RatecodeID AS code, t.total_amount AS e, {_MINUTES} AS m
    FROM (SELECT * FROM trip_records UNION ALL BY NAME SELECT * FROM legacy_trips) t
    JOIN latest_delivery l ON t.source_file = l.source_file AND t.delivered_at = l.delivered_at
    JOIN zones z ON z.LocationID = t.PULocationID LEFT JOIN zones d ON d.LocationID = t.DOLocationID
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND {_positive('trip_distance')} AND {_positive('fare_amount')}
      AND {_MINUTES} BETWEEN 1 AND 120 AND t.RatecodeID IN (1, 2) AND z.Zone IS NOT NULL
)
SELECT pickup_zone, pickup_borough, count_if(code = 2) AS flat_trips, count_if(code = 1) AS standard_trips,
       {_r('(avg(e) FILTER (code = 2) / (avg(m) FILTER (code = 2) / 60))')} AS flat_hourly_rate,
       {_r('(avg(e) FILTER (code = 1) / (avg(m) FILTER (code = 1) / 60))')} AS standard_hourly_rate
FROM coded GROUP BY 1, 2"""

def _gap(column: str) -> str:
    return f"avg({column}) FILTER (payment_type = 1) - avg({column}) FILTER (payment_type = 2)"


CARD_PREMIUM_CAUSES = LAYERS + f"""
SELECT distance_range, count_if(payment_type = 1) AS card_trips, count_if(payment_type = 2) AS cash_trips, {_gap('total_earnings')} AS earnings_gap,
       {_gap('fare_amount')} AS fare_gap, {_gap('tip_amount')} AS tip_gap
FROM (SELECT unnest(['all', {_BAND}]) AS distance_range, * FROM silver WHERE payment_type IN (1, 2)) GROUP BY 1"""

ZONE_SUPPLY_AND_DEMAND = LAYERS + """
SELECT zone, borough, hour, count_if(up) AS pickups, count_if(NOT up) AS dropoffs, count_if(up) - count_if(NOT up) AS shortage
FROM (SELECT pickup_zone AS zone, pickup_borough AS borough, pickup_hour AS hour, true AS up FROM silver
      UNION ALL SELECT dropoff_zone, dropoff_borough, hour(dropoff_datetime), false FROM silver)
WHERE zone IS NOT NULL GROUP BY 1, 2, 3"""

BEST_SHIFT_START = LAYERS + f""", rates AS (
    SELECT dayofweek(pickup_date) * 24 + pickup_hour AS h, 60 * avg(total_earnings) / avg(trip_duration_minutes) AS rate FROM ({_PAID}) GROUP BY 1
), shifts AS (
    SELECT s, CASE WHEN count(rate) = 8 THEN {_r('sum(rate)')} END AS shift_earnings
    FROM range(168) t(s) CROSS JOIN range(8) u(k) LEFT JOIN rates ON h = (s + k) % 168 GROUP BY 1
)
SELECT s // 24 + 1 AS day_num, s % 24 AS start_hour, shift_earnings,
       row_number() OVER (PARTITION BY s // 24 ORDER BY shift_earnings DESC NULLS LAST, s) AS place FROM shifts"""

_WAITS = LAYERS + f""", paid AS ({_PAID} AND dropoff_zone IS NOT NULL),
pickups AS (SELECT DISTINCT pickup_zone AS zone, pickup_datetime AS at FROM silver WHERE pickup_zone IS NOT NULL),
waits AS (
    SELECT p.*, least(coalesce(epoch_us(n.at) - epoch_us(p.dropoff_datetime), 7200000000), 7200000000) AS wait
    FROM paid p ASOF LEFT JOIN pickups n ON p.dropoff_zone = n.zone AND p.dropoff_datetime <= n.at
)"""

IDLE_TIME_BY_DISTANCE = _WAITS + f"""
SELECT {_BAND} AS distance_range, count(*) AS trips, avg(wait) / 60000000 AS avg_wait_minutes, 60 * avg(total_earnings) / avg(trip_duration_minutes) AS hourly_rate,
       60 * avg(total_earnings) / (avg(trip_duration_minutes) + avg(wait) / 60000000) AS hourly_rate_with_wait
FROM waits GROUP BY 1"""

REPOSITION_GAIN = _WAITS + """, both_ends AS (SELECT * FROM waits WHERE pickup_zone IS NOT NULL),
zone_values AS (
    SELECT * FROM (SELECT pickup_zone AS z, avg(total_earnings) AS e, avg(trip_duration_minutes) AS m FROM both_ends GROUP BY 1)
    JOIN (SELECT dropoff_zone AS z, avg(wait) / 60000000 AS w FROM both_ends GROUP BY 1) USING (z)
), drives AS (
    SELECT pickup_zone AS f, dropoff_zone AS t, count(*) AS n, avg(trip_duration_minutes) AS d FROM both_ends WHERE pickup_zone <> dropoff_zone GROUP BY 1, 2
)
SELECT f AS from_zone, t AS to_zone, n AS drives, d AS drive_minutes, 60 * a.e / (a.w + a.m) AS stay_rate, 60 * b.e / (d + b.w + b.m) AS move_rate,
       60 * b.e / (d + b.w + b.m) - 60 * a.e / (a.w + a.m) AS gain
FROM drives JOIN zone_values a ON a.z = f JOIN zone_values b ON b.z = t"""

# Every reference query, by job name.
ALL = {
    "start_zone_value": START_ZONE_VALUE,
    "steady_pickup_zones": STEADY_PICKUP_ZONES,
    "fare_component_check": FARE_COMPONENT_CHECK,
    "airport_trip_earnings": AIRPORT_TRIP_EARNINGS,
    "card_premium_causes": CARD_PREMIUM_CAUSES,
    "zone_supply_and_demand": ZONE_SUPPLY_AND_DEMAND,
    "best_shift_start": BEST_SHIFT_START,
    "idle_time_by_distance": IDLE_TIME_BY_DISTANCE,
    "reposition_gain": REPOSITION_GAIN,
    "ingest_monthly_trips": INGEST_MONTHLY_TRIPS,
    "ingest_zone_lookup": INGEST_ZONE_LOOKUP,
    "clean_trips": CLEAN_TRIPS,
    "run_earnings_stages": RUN_EARNINGS_STAGES,
    "replace_months": REPLACE_MONTHS,
    "clean_trips_valid_passengers": CLEAN_TRIPS_VALID_PASSENGERS,
    "trips_between_dates": TRIPS_BETWEEN_DATES,
    "earnings_by_zone": EARNINGS_BY_ZONE,
    "earnings_by_hour": EARNINGS_BY_HOUR,
    "trip_distance_analysis": TRIP_DISTANCE_ANALYSIS,
    "distance_band_share": DISTANCE_BAND_SHARE,
    "payment_type_analysis": PAYMENT_TYPE_ANALYSIS,
    "payment_three_way": PAYMENT_THREE_WAY,
    "payment_method_share": PAYMENT_METHOD_SHARE,
    "hourly_rate_by_zone": HOURLY_RATE_BY_ZONE,
    "hourly_rate_by_zone_for_dates": HOURLY_RATE_BY_ZONE_FOR_DATES,
    "hourly_rate_by_zone_per_month": HOURLY_RATE_BY_ZONE_PER_MONTH,
    "hourly_rate_by_route": HOURLY_RATE_BY_ROUTE,
    "hourly_rate_zone_to_borough": HOURLY_RATE_ZONE_TO_BOROUGH,
    "underserved_routes": UNDERSERVED_ROUTES,
    "underserved_routes_for_dates": UNDERSERVED_ROUTES_FOR_DATES,
    "underserved_routes_per_month": UNDERSERVED_ROUTES_PER_MONTH,
    "rare_routes_by_month": RARE_ROUTES_BY_MONTH,
    "route_volume_distribution": ROUTE_VOLUME_DISTRIBUTION,
    "day_of_week_analysis": DAY_OF_WEEK_ANALYSIS,
    "daily_earnings": DAILY_EARNINGS,
    "monthly_earnings_trend": MONTHLY_EARNINGS_TREND,
    "earnings_by_weekday_hour": EARNINGS_BY_WEEKDAY_HOUR,
    "earnings_by_borough": EARNINGS_BY_BOROUGH,
    "earnings_by_zone_hour": EARNINGS_BY_ZONE_HOUR,
    "tip_percentage_by_zone": TIP_PERCENTAGE_BY_ZONE,
    "duration_class_counts": DURATION_CLASS_COUNTS,
    "trip_id_collisions": TRIP_ID_COLLISIONS,
    "zone_scorecard": ZONE_SCORECARD,
    "best_and_worst_hour": BEST_AND_WORST_HOUR,
    "best_and_worst_day": BEST_AND_WORST_DAY,
    "best_and_worst_distance_band": BEST_AND_WORST_DISTANCE_BAND,
    "best_and_worst_payment": BEST_AND_WORST_PAYMENT,
    "quality_profile": QUALITY_PROFILE,
    "rejected_trips": REJECTED_TRIPS,
    "stray_date_rows": STRAY_DATE_ROWS,
    "bronze_rows_per_day": BRONZE_ROWS_PER_DAY,
    "repeated_raw_rows": REPEATED_RAW_ROWS,
    "unmapped_location_ids": UNMAPPED_LOCATION_IDS,
    "zone_name_collisions": ZONE_NAME_COLLISIONS,
    "duplicate_zone_codes": DUPLICATE_ZONE_CODES,
    "corrected_month_changes": CORRECTED_MONTH_CHANGES,
    "monthly_file_inventory": MONTHLY_FILE_INVENTORY,
    "load_run_status": LOAD_RUN_STATUS,
    "resume_ingest_after_stop": RESUME_INGEST_AFTER_STOP,
    "headline_advice": HEADLINE_ADVICE,
    "file_schema_check": FILE_SCHEMA_CHECK,
}
