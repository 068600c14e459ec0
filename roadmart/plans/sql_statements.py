"""SQL statements of what the catalog's queries return, in DuckDB's dialect,
over views named after the tables.

They are written independently of the DataFrame plans and used by the test
suite to cross-check them.  Shared pieces (the load source,
the parsed fields, staging) are CTE fragments composed below; each public
constant is one complete statement named after the query it states.
"""

from __future__ import annotations

# Missing-value tokens (see roadmart.schemas.MISSING_TOKENS).
_TOKENS = ("('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', "
           "'1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')")
# Unicode White_Space characters, spelled out for RE2.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _untoken(x: str) -> str:
    return f"(CASE WHEN {x} IN {_TOKENS} THEN NULL ELSE {x} END)"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _label(x: str) -> str:
    return _strip(_untoken(x))


def _number(x: str) -> str:
    t = _strip(_untoken(x))
    return (f"(CASE WHEN regexp_full_match({t}, '(?i)[+-]?inf(inity)?') THEN "
            f"(CASE WHEN starts_with({t}, '-') THEN -'inf'::DOUBLE ELSE 'inf'::DOUBLE END) "
            f"WHEN regexp_full_match({t}, '{_NUM}') THEN TRY_CAST({t} AS DOUBLE) END)")


def _time(x: str) -> str:
    t = _untoken(x)
    return (f"(CASE WHEN regexp_full_match({t}, '{_TIME}') "
            f"THEN TRY_CAST(try_strptime({t}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END)")


def _round(num: str, den: str, digits: int, scale: int = 1, precision: int = 18) -> str:
    """num * scale / den rounded half away from zero, exact integer arithmetic."""
    f = scale * 10 ** digits
    n = f"(CAST({num} AS HUGEINT) * {f})"
    d = f"CAST({den} AS HUGEINT)"
    units = (f"(CASE WHEN {n} < 0 THEN -((-{n} * 2 + {d}) // ({d} * 2)) "
             f"ELSE ({n} * 2 + {d}) // ({d} * 2) END)")
    if digits == 0:
        return f"CAST({units} AS DECIMAL({precision},0))"
    unit = "0." + "0" * (digits - 1) + "1"
    return f"CAST({units} * {unit} AS DECIMAL({precision},{digits}))"


_SOURCE = """
latest AS (SELECT file_name, max(landed_at) AS landed_at FROM road_readings GROUP BY file_name),
src AS (
  SELECT DISTINCT r.* FROM road_readings r
  JOIN latest l ON r.file_name = l.file_name AND r.landed_at = l.landed_at
)"""

_PARSED_FIELDS = f"""
    file_name, line_number, site_id, landed_at, date_time,
    {_time('date_time')} AS observed_at,
    coalesce({_label('holiday')}, '') AS holiday,
    {_label('weather_main')} AS weather_main,
    {_label('weather_description')} AS weather_description,
    {_number('temp')} AS temp,
    {_number('rain_1h')} AS rain_1h,
    {_number('snow_1h')} AS snow_1h,
    {_number('clouds_all')} AS clouds_all,
    {_number('traffic_volume')} AS traffic_volume"""

_REASON = """CASE
    WHEN coalesce(weather_main, '') = '' OR coalesce(weather_description, '') = ''
      THEN 'missing_weather_classification'
    WHEN observed_at IS NULL THEN 'invalid_observation_time'
    WHEN NOT coalesce(temp BETWEEN 0 AND 330, false)
      OR NOT coalesce(rain_1h >= 0, false)
      OR NOT coalesce(snow_1h >= 0, false)
      OR NOT coalesce(clouds_all BETWEEN 0 AND 100, false)
      OR NOT coalesce(traffic_volume BETWEEN 0 AND 10000, false)
      THEN 'invalid_measurement'
  END"""

_VALIDATED = _SOURCE + f""",
parsed AS (SELECT {_PARSED_FIELDS} FROM src),
validated AS (SELECT *, {_REASON} AS rejection_reason FROM parsed)"""

_CLEAN = _VALIDATED + """,
clean AS (
  SELECT file_name, line_number AS source_row_number, observed_at, holiday,
         temp AS temp_kelvin, rain_1h, snow_1h,
         CAST(trunc(clouds_all) AS INTEGER) AS clouds_all,
         weather_main, weather_description,
         CAST(trunc(traffic_volume) AS INTEGER) AS traffic_volume
  FROM validated WHERE rejection_reason IS NULL
)"""


def _plain(x: str) -> str:
    return (f"(CASE WHEN isinf({x}) THEN (CASE WHEN {x} > 0 THEN 'inf' ELSE '-inf' END) "
            f"ELSE CAST({x} AS VARCHAR) END)")


_IDS = _CLEAN + f""",
ids AS (
  SELECT *, substr(sha256(concat_ws('|',
      strftime(observed_at, '%Y-%m-%d %H:%M:%S'), holiday,
      {_plain('temp_kelvin')}, {_plain('rain_1h')}, {_plain('snow_1h')},
      CAST(clouds_all AS VARCHAR), weather_main, weather_description,
      CAST(traffic_volume AS VARCHAR), CAST(source_row_number AS VARCHAR), file_name)), 1, 32)
    AS observation_id
  FROM clean
)"""

_STAGING_TEMPLATE = """
stg AS (
  SELECT observation_id, observed_at,
    CAST(observed_at AS DATE) AS observation_date,
    CAST(hour(observed_at) AS INTEGER) AS hour_of_day,
    CAST(isodow(observed_at) AS INTEGER) AS iso_day_of_week,
    isodow(observed_at) IN (6, 7) AS is_weekend,
    nullif(holiday, '') AS holiday,
    CAST(round(CAST(CAST(temp_kelvin AS VARCHAR) AS DECIMAL(38,20)) - 273.15, 2) AS DECIMAL(5,2))
      AS temp_celsius,
    rain_1h, snow_1h, clouds_all,
    lower(weather_main) AS weather_main,
    lower(weather_description) AS weather_description,
    md5(lower(weather_main) || '|' || lower(weather_description)) AS weather_key,
    traffic_volume,
    CASE WHEN traffic_volume >= 4000 THEN 'heavy'
         WHEN traffic_volume >= 2000 THEN 'moderate' ELSE 'light' END AS traffic_state,
    source_row_number, batch_id, ingested_at
  FROM {raw}
)"""
_STAGING = _STAGING_TEMPLATE.format(raw="raw_observations")

_FACT_TEMPLATE = """,
fct AS (
  SELECT observation_id, observed_at, observation_date, hour_of_day, iso_day_of_week,
    is_weekend, holiday, weather_key, temp_celsius, rain_1h, snow_1h, clouds_all,
    traffic_volume, traffic_state, batch_id, ingested_at
  FROM stg
),
dim_weather AS (SELECT DISTINCT weather_key, weather_main, weather_description FROM stg),
dim_date AS (
  SELECT DISTINCT observation_date AS date_key,
    CAST(day(observation_date) AS INTEGER) AS day_of_month,
    CAST(month(observation_date) AS INTEGER) AS month_number,
    CAST(quarter(observation_date) AS INTEGER) AS quarter_number,
    CAST(year(observation_date) AS INTEGER) AS year_number,
    CAST(isodow(observation_date) AS INTEGER) AS iso_day_of_week,
    isodow(observation_date) IN (6, 7) AS is_weekend
  FROM stg
)"""
_FACT = _STAGING + _FACT_TEMPLATE

_HEAVY = "count(*) FILTER (WHERE traffic_state = 'heavy')"

_WEATHER_IMPACT = _FACT + f""",
weather_impact AS (
  SELECT d.weather_main, d.weather_description,
    count(*) AS observation_count,
    {_round('sum(f.traffic_volume)', 'count(*)', 1)} AS avg_traffic_volume,
    {_round('sum(f.temp_celsius * 100)', 'count(*) * 100', 1)} AS avg_temp_celsius,
    {_round(_HEAVY, 'count(*)', 1, 100)} AS heavy_traffic_rate_percent
  FROM fct f JOIN dim_weather d ON f.weather_key = d.weather_key
  GROUP BY d.weather_main, d.weather_description
)"""

_HOURLY = f"""
hourly AS (
  SELECT hour_of_day, is_weekend, count(*) AS observation_count,
    {_round('sum(traffic_volume)', 'count(*)', 1)} AS avg_traffic_volume,
    CAST(quantile_cont(traffic_volume, 0.5) AS DECIMAL(18,1)) AS median_traffic_volume,
    {_round(_HEAVY, 'count(*)', 1, 100)} AS heavy_traffic_rate_percent
  FROM fct GROUP BY hour_of_day, is_weekend
)"""

_CONGESTION = f"""
congestion AS (
  SELECT iso_day_of_week, hour_of_day, iso_day_of_week IN (6, 7) AS is_weekend,
    count(*) AS observation_count,
    {_round('sum(traffic_volume)', 'count(*)', 1)} AS avg_traffic_volume,
    {_round(_HEAVY, 'count(*)', 1, 100)} AS heavy_traffic_rate_percent,
    max(traffic_volume) AS peak_traffic_volume
  FROM fct GROUP BY iso_day_of_week, hour_of_day
)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


# ------------------------------------------------------------- parsing

PARSE_TIMES = f"""
SELECT file_name, line_number, landed_at, date_time, {_time('date_time')} AS observed_at
FROM road_readings
"""

PARSE_MEASURES = f"""
SELECT file_name, line_number, landed_at,
  {_number('temp')} AS temp, {_number('rain_1h')} AS rain_1h, {_number('snow_1h')} AS snow_1h,
  {_number('clouds_all')} AS clouds_all, {_number('traffic_volume')} AS traffic_volume
FROM road_readings
"""

CLEAN_LABELS = f"""
SELECT file_name, line_number, landed_at,
  coalesce({_label('holiday')}, '') AS holiday,
  {_label('weather_main')} AS weather_main,
  {_label('weather_description')} AS weather_description
FROM road_readings
"""

TIME_WINDOW = f"""
SELECT file_name, line_number, landed_at, holiday, temp, rain_1h, snow_1h, clouds_all,
  weather_main, weather_description, date_time, traffic_volume, observed_at
FROM (SELECT *, {_time('date_time')} AS observed_at FROM road_readings) t
WHERE observed_at BETWEEN TIMESTAMP '2018-09-01 00:00:00' AND TIMESTAMP '2018-09-30 23:00:00'
"""

REJECTION_REASONS = _with(_VALIDATED, """
SELECT file_name, line_number, site_id, rejection_reason FROM validated
""")

CLEAN_ROWS = _with(_CLEAN, "SELECT * FROM clean")

ROW_FINGERPRINT = _with(_IDS, "SELECT file_name, source_row_number, observation_id FROM ids")

BATCH_SUMMARY = _with(_IDS, """
SELECT
  (SELECT count(*) FROM validated) AS source_rows,
  (SELECT count(*) FROM validated) AS window_rows,
  (SELECT count(*) FROM clean) AS accepted_rows,
  (SELECT count(*) FROM validated WHERE rejection_reason IS NOT NULL) AS rejected_rows,
  round_even((SELECT count(*) FROM validated WHERE rejection_reason IS NOT NULL)::DOUBLE
        / greatest((SELECT count(*) FROM validated), 1), 6) AS rejection_rate,
  (SELECT count(DISTINCT observation_id) FROM ids) AS distinct_observations,
  (SELECT min(observed_at) FROM clean) AS min_observed_at,
  (SELECT max(observed_at) FROM clean) AS max_observed_at
""")

SITE_REJECTION_RATES = _with(_VALIDATED, f"""
SELECT site_id, count(*) AS source_rows,
  count(rejection_reason) AS rejected_rows,
  count(*) FILTER (WHERE rejection_reason = 'missing_weather_classification') AS missing_weather,
  count(*) FILTER (WHERE rejection_reason = 'invalid_observation_time') AS bad_time,
  count(*) FILTER (WHERE rejection_reason = 'invalid_measurement') AS bad_measure,
  {_round('count(rejection_reason)', 'count(*)', 6, precision=10)} AS rejection_rate
FROM validated GROUP BY site_id
""")

REJECTIONS_BY_FILE = _with(_VALIDATED, f"""
SELECT file_name, max(site_id) AS site_id, max(landed_at) AS landed_at,
  count(*) AS source_rows, count(rejection_reason) AS rejected_rows,
  count(*) FILTER (WHERE rejection_reason = 'missing_weather_classification') AS missing_weather,
  count(*) FILTER (WHERE rejection_reason = 'invalid_observation_time') AS bad_time,
  count(*) FILTER (WHERE rejection_reason = 'invalid_measurement') AS bad_measure,
  {_round('count(rejection_reason)', 'count(*)', 6, precision=10)} AS rejection_rate
FROM validated GROUP BY file_name HAVING count(rejection_reason) > 0
""")

REPEATED_READINGS = _with(_SOURCE, """
SELECT file_name, min(line_number) AS first_line, count(*) AS copies,
  list_sort(list(line_number)) AS lines
FROM src
GROUP BY file_name, holiday, temp, rain_1h, snow_1h, clouds_all, weather_main,
  weather_description, date_time, traffic_volume
HAVING count(*) >= 2
""")

LABEL_VARIANTS = _with(_CLEAN + """,
spellings AS (
  SELECT weather_main, weather_description, count(*) AS readings,
    lower(weather_main) AS folded_main, lower(weather_description) AS folded_description
  FROM clean GROUP BY weather_main, weather_description
),
shares AS (
  SELECT *, sum(readings) OVER (PARTITION BY folded_main, folded_description) AS folded_readings
  FROM spellings
)""", f"""
SELECT folded_main, folded_description, weather_main, weather_description, readings,
  {_round('readings', 'folded_readings', 1, 100, precision=5)} AS share_percent
FROM shares
""")

# ------------------------------------------------------------------ models

STAGING = _with(_STAGING, "SELECT * FROM stg")
FACT_ROWS = _with(_FACT, "SELECT * FROM fct")
DIM_DATE = _with(_FACT, "SELECT * FROM dim_date")
DIM_WEATHER = _with(_FACT, "SELECT * FROM dim_weather")
HOURLY_PATTERNS = _with(_FACT + "," + _HOURLY, "SELECT * FROM hourly")
HOURLY_REPORT = _with(_FACT + "," + _HOURLY, "SELECT * FROM hourly ORDER BY hour_of_day, is_weekend")
WEATHER_IMPACT = _with(_WEATHER_IMPACT, "SELECT * FROM weather_impact")
WEATHER_REPORT = _with(_WEATHER_IMPACT, """
SELECT * FROM weather_impact ORDER BY observation_count DESC, weather_main, weather_description
""")
CONGESTION_PROFILE = _with(_FACT + "," + _CONGESTION, "SELECT * FROM congestion")
CONGESTION_REPORT = _with(_FACT + "," + _CONGESTION,
                          "SELECT * FROM congestion ORDER BY iso_day_of_week, hour_of_day")

TOP_WEATHER = _with(_WEATHER_IMPACT, """
SELECT CAST(row_number() OVER (ORDER BY observation_count DESC, weather_main, weather_description)
            AS INTEGER) AS rank,
  weather_main, weather_description, observation_count, avg_traffic_volume,
  heavy_traffic_rate_percent
FROM weather_impact WHERE observation_count >= 100
ORDER BY observation_count DESC, weather_main, weather_description
LIMIT 8
""")

SITE_HOURLY_PATTERNS = _with(_FACT, """
SELECT site_id, hour_of_day, is_weekend, count(*) AS observation_count,
  CAST(round(CAST(sum(traffic_volume) AS DECIMAL(38,8)) / count(*), 1) AS DECIMAL(18,1)) AS avg_traffic_volume,
  CAST(median(traffic_volume) AS DECIMAL(18,1)) AS median_traffic_volume,
  CAST(round(100 * CAST(count(*) FILTER (traffic_state = 'heavy') AS DECIMAL(38,8)) / count(*), 1) AS DECIMAL(18,1))
    AS heavy_traffic_rate_percent
FROM fct LEFT JOIN observation_sites USING (observation_id) GROUP BY ALL
""")

_SITED = _STAGING + """,
sited AS (SELECT * FROM stg JOIN observation_sites USING (observation_id))"""

WEATHER_EFFECT = _with(_SITED, """
SELECT weather_main, count(*) AS observation_count, count(usual) AS matched_count,
  CAST(sum(traffic_volume) FILTER (usual IS NOT NULL) AS DOUBLE) / nullif(sum(usual), 0) AS volume_ratio
FROM sited LEFT JOIN (SELECT site_id, hour_of_day, is_weekend, avg(traffic_volume) AS usual FROM sited
                      WHERE weather_main = 'clear' GROUP BY ALL) USING (site_id, hour_of_day, is_weekend)
WHERE weather_main <> 'clear' GROUP BY weather_main
""")

VOLUME_GROWTH = _with(_SITED + """,
monthly AS (SELECT site_id, hour_of_day, is_weekend, CAST(date_trunc('month', observed_at) AS DATE) AS month,
              avg(traffic_volume) AS volume FROM sited GROUP BY ALL)""", """
SELECT a.month AS month_start, count(b.volume) AS matched_groups,
  sum(a.volume) FILTER (b.volume IS NOT NULL) / nullif(sum(b.volume), 0) AS volume_ratio
FROM monthly a LEFT JOIN monthly b ON (a.site_id, a.hour_of_day, a.is_weekend) = (b.site_id, b.hour_of_day, b.is_weekend)
  AND a.month = b.month + INTERVAL 1 YEAR
GROUP BY a.month
""")

UNUSUAL_READINGS = _with(_SITED + """,
middle AS (SELECT *, median(traffic_volume) OVER same AS usual_volume, count(*) OVER same AS readings
           FROM sited WINDOW same AS (PARTITION BY site_id, hour_of_day, is_weekend)),
spread AS (SELECT *, median(abs(traffic_volume - usual_volume)) OVER (PARTITION BY site_id, hour_of_day, is_weekend) AS usual_spread
           FROM middle)""", """
SELECT observation_id, site_id, observed_at, traffic_volume, usual_volume, usual_spread FROM spread
WHERE readings >= 10 AND abs(traffic_volume - usual_volume) > 5 * usual_spread
""")

WITHDRAW_BATCH = _with(_FACT, """
SELECT * FROM fct WHERE batch_id IS DISTINCT FROM
  (SELECT last_batch_id FROM load_marks WHERE pipeline_name = 'road_ingest_main')
""")

#: Every hour of every month is listed here, and gaps are runs of those without a reading.
SITE_COVERAGE = """
WITH seen AS (SELECT DISTINCT site_id, date_trunc('hour', observed_at) AS hour
              FROM raw_observations JOIN observation_sites USING (observation_id)),
span AS (SELECT site_id, date_trunc('month', min(hour)) AS first, date_trunc('month', max(hour)) AS last FROM seen GROUP BY 1),
months AS (SELECT site_id, unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS month FROM span),
hours AS (SELECT site_id, month, unnest(generate_series(month, month + INTERVAL 1 MONTH - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour
          FROM months),
missing AS (SELECT site_id, month, hour, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY site_id, month ORDER BY hour) AS run
            FROM hours ANTI JOIN seen USING (site_id, hour)),
gaps AS (SELECT site_id, month, run, count(*) AS length, min(hour) AS start FROM missing GROUP BY ALL),
longest AS (SELECT site_id, month, length, start FROM gaps
            QUALIFY row_number() OVER (PARTITION BY site_id, month ORDER BY length DESC, start) = 1),
counted AS (SELECT site_id, month, count(*) AS expected, count(seen.hour) AS observed
            FROM hours LEFT JOIN seen USING (site_id, hour) GROUP BY ALL)
SELECT site_id, CAST(month AS DATE) AS month_start, expected AS expected_hours, observed AS observed_hours,
  expected - observed AS missing_hours, coalesce(length, 0) AS longest_gap_hours, start AS longest_gap_start
FROM counted LEFT JOIN longest USING (site_id, month)
"""

#: An episode starts at a heavy hour that follows no heavy one.
CONGESTION_EPISODES = """
WITH heavy AS (SELECT site_id, date_trunc('hour', observed_at) AS hour, count(*) AS n, max(traffic_volume) AS peak
               FROM raw_observations JOIN observation_sites USING (observation_id)
               GROUP BY ALL HAVING sum(traffic_volume) >= 4000 * count(*)),
marked AS (SELECT *, CASE WHEN lag(hour) OVER (PARTITION BY site_id ORDER BY hour) = hour - INTERVAL 1 HOUR THEN 0 ELSE 1 END AS new
           FROM heavy),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY site_id ORDER BY hour) AS episode FROM marked)
SELECT site_id, min(hour) AS started_at, count(*) AS duration_hours, CAST(sum(n) AS BIGINT) AS observation_count,
  max(peak) AS peak_volume
FROM numbered GROUP BY site_id, episode
"""

MONTHLY_VOLUME = _with(_FACT, f"""
SELECT d.year_number, d.month_number, count(*) AS observation_count,
  count(DISTINCT f.observation_date) AS days_observed,
  {_round('sum(f.traffic_volume)', 'count(*)', 1)} AS avg_traffic_volume,
  {_round("count(*) FILTER (WHERE f.traffic_state = 'heavy')", 'count(*)', 1, 100)}
    AS heavy_traffic_rate_percent,
  {_round('count(*) FILTER (WHERE d.is_weekend)', 'count(*)', 1, 100)} AS weekend_share_percent
FROM fct f JOIN dim_date d ON f.observation_date = d.date_key
GROUP BY d.year_number, d.month_number
""")

HOLIDAY_VOLUME = _with(_FACT, f"""
SELECT holiday, count(*) AS observation_count, count(DISTINCT observation_date) AS days_observed,
  {_round('sum(traffic_volume)', 'count(*)', 1)} AS avg_traffic_volume,
  {_round(_HEAVY, 'count(*)', 1, 100)} AS heavy_traffic_rate_percent
FROM fct GROUP BY holiday
""")

WEATHER_KEY_COLLISIONS = _with(_STAGING + """,
pairs AS (
  SELECT weather_key, weather_main, weather_description, count(*) AS n
  FROM stg GROUP BY weather_key, weather_main, weather_description
)""", """
SELECT weather_key, count(*) AS pairs,
  list_sort(list(weather_main || ' / ' || weather_description)) AS labels,
  CAST(sum(n) AS BIGINT) AS observation_count
FROM pairs GROUP BY weather_key HAVING count(*) >= 2
""")

FACT_DELTA = _with(_FACT, """
SELECT * FROM fct WHERE ingested_at > (
  SELECT coalesce(max(ingested_at), TIMESTAMPTZ '1900-01-01 00:00:00+00')
  FROM fct WHERE ingested_at < TIMESTAMPTZ '2018-01-01 00:00:00+00')
""")

# ---------------------------------------------------------------- checks

CHECK_NOT_NULL = _with(_FACT + """,
counts AS (
  SELECT 'staging' AS model, 'observation_id' AS column_name,
         count(*) FILTER (WHERE observation_id IS NULL) AS failures FROM stg
  UNION ALL SELECT 'staging', 'observed_at', count(*) FILTER (WHERE observed_at IS NULL) FROM stg
  UNION ALL SELECT 'staging', 'weather_key', count(*) FILTER (WHERE weather_key IS NULL) FROM stg
  UNION ALL SELECT 'staging', 'traffic_volume', count(*) FILTER (WHERE traffic_volume IS NULL) FROM stg
  UNION ALL SELECT 'dim_weather', 'weather_key', count(*) FILTER (WHERE weather_key IS NULL) FROM dim_weather
  UNION ALL SELECT 'dim_date', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM dim_date
  UNION ALL SELECT 'fact', 'observation_id', count(*) FILTER (WHERE observation_id IS NULL) FROM fct
  UNION ALL SELECT 'fact', 'traffic_volume', count(*) FILTER (WHERE traffic_volume IS NULL) FROM fct
)""", """
SELECT model, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM counts
""")

CHECK_UNIQUE = _with(_FACT + """,
counts AS (
  SELECT 'staging' AS model, 'observation_id' AS column_name,
    (SELECT count(*) FROM (SELECT observation_id FROM stg WHERE observation_id IS NOT NULL
                           GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'dim_weather', 'weather_key',
    (SELECT count(*) FROM (SELECT weather_key FROM dim_weather WHERE weather_key IS NOT NULL
                           GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_date', 'date_key',
    (SELECT count(*) FROM (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL
                           GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact', 'observation_id',
    (SELECT count(*) FROM (SELECT observation_id FROM fct WHERE observation_id IS NOT NULL
                           GROUP BY 1 HAVING count(*) > 1))
)""", """
SELECT model, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM counts
""")

CHECK_ACCEPTED_VALUES = _with(_STAGING, """
SELECT 'staging' AS model, 'traffic_state' AS column_name, count(*) AS failures,
  CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT DISTINCT traffic_state FROM stg
      WHERE traffic_state IS NOT NULL AND traffic_state NOT IN ('light', 'moderate', 'heavy'))
""")

CHECK_RELATIONSHIPS = _with(_FACT + """,
counts AS (
  SELECT 'fact' AS model, 'weather_key' AS column_name, 'dim_weather.weather_key' AS parent,
    (SELECT count(*) FROM fct WHERE weather_key IS NOT NULL
       AND weather_key NOT IN (SELECT weather_key FROM dim_weather WHERE weather_key IS NOT NULL))
       AS failures
  UNION ALL SELECT 'fact', 'observation_date', 'dim_date.date_key',
    (SELECT count(*) FROM fct WHERE observation_date IS NOT NULL
       AND observation_date NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL))
)""", """
SELECT model, column_name, parent, failures,
  CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM counts
""")

CHECK_SUMMARY = """
SELECT invocation_id, count(*) AS executed,
  count(*) FILTER (WHERE status = 'pass') AS passed,
  count(*) FILTER (WHERE status NOT IN ('pass', 'success')) AS failed,
  coalesce(list_sort(list(replace(string_split(unique_id, '.')[-2], '_', ' '))
                     FILTER (WHERE status = 'pass')), []) AS passing,
  min(completed_at) AS first_completed_at, max(completed_at) AS last_completed_at
FROM model_test_results GROUP BY invocation_id
"""

# ----------------------------------------------------------------- reports

TOTALS = _with(_FACT, f"""
SELECT count(*) AS observations, min(observation_date) AS min_date,
  max(observation_date) AS max_date,
  {_round('sum(traffic_volume)', 'count(*)', 0)} AS avg_traffic_volume,
  {_round(_HEAVY, 'count(*)', 1, 100)} AS heavy_traffic_rate
FROM fct
""")

HOURLY_CURVE = _with(_FACT, f"""
SELECT hour_of_day, {_round('sum(traffic_volume)', 'count(*)', 0)} AS avg_traffic_volume
FROM fct GROUP BY hour_of_day ORDER BY hour_of_day
""")

TABLE_PROFILE = """
SELECT count(*) AS warehouse_raw_rows, min(observed_at) AS warehouse_min_at,
  max(observed_at) AS warehouse_max_at
FROM raw_observations
"""

RECENT_RUNS = """
SELECT CAST(row_number() OVER (ORDER BY finished_at DESC, batch_id) AS INTEGER) AS rank, *
FROM load_runs ORDER BY finished_at DESC, batch_id LIMIT 5
"""

QUALITY_HISTORY = """
SELECT batch_id, check_name, check_value, threshold, passed
FROM check_results ORDER BY batch_id, check_name
"""

CURRENT_MARK = """
SELECT 'road_ingest_main' AS pipeline_name, max(last_event_at) AS last_event_at
FROM load_marks WHERE pipeline_name = 'road_ingest_main'
"""

APPROX_DISTINCT_IDS_EXACT = """
SELECT batch_id, count(*) AS stored_rows, count(DISTINCT observation_id) AS approx_distinct_ids
FROM raw_observations GROUP BY batch_id
"""

BATCH_RECONCILIATION = """
WITH stored AS (SELECT batch_id, count(*) AS stored_rows FROM raw_observations GROUP BY batch_id)
SELECT coalesce(r.batch_id, s.batch_id) AS batch_id, r.pipeline_name, r.finished_at,
  r.accepted_rows, coalesce(s.stored_rows, 0) AS stored_rows,
  r.accepted_rows - coalesce(s.stored_rows, 0) AS overwritten_rows,
  r.batch_id IS NOT NULL AS in_ledger
FROM load_runs r FULL OUTER JOIN stored s ON r.batch_id = s.batch_id
"""

DUPLICATE_DELIVERIES = """
WITH landings AS (
  SELECT file_name, landed_at, count(*) AS all_rows
  FROM road_readings GROUP BY file_name, landed_at
),
distinct_rows AS (
  SELECT DISTINCT * FROM road_readings
),
per_landing AS (
  SELECT file_name, landed_at, count(*) AS distinct_rows,
    max(site_id) AS site_id
  FROM distinct_rows GROUP BY file_name, landed_at
),
content AS (
  SELECT file_name, landed_at,
    list_sort(list(struct_pack(l := line_number, h := holiday, t := temp, r := rain_1h,
      s := snow_1h, c := clouds_all, m := weather_main, d := weather_description,
      dt := date_time, v := traffic_volume))) AS rows_set
  FROM distinct_rows GROUP BY file_name, landed_at
),
per_file AS (
  SELECT p.file_name, max(p.site_id) AS site_id, count(*) AS landings,
    min(p.landed_at) AS first_landed_at, max(p.landed_at) AS last_landed_at,
    arg_max(p.distinct_rows, p.landed_at) AS latest_rows,
    sum(l.all_rows) - sum(p.distinct_rows) AS listed_twice,
    count(DISTINCT c.rows_set) = 1 AS same_content
  FROM per_landing p
  JOIN landings l ON p.file_name = l.file_name AND p.landed_at = l.landed_at
  JOIN content c ON p.file_name = c.file_name AND p.landed_at = c.landed_at
  GROUP BY p.file_name
)
SELECT file_name, site_id, landings, first_landed_at, last_landed_at, latest_rows,
  CAST(listed_twice AS BIGINT) AS listed_twice, same_content
FROM per_file WHERE landings >= 2 OR listed_twice > 0
"""

# -------------------------------------------------------------- loads

_MARK = ("(SELECT max(last_event_at) - INTERVAL 24 HOUR FROM load_marks "
         "WHERE pipeline_name = 'road_ingest_main')")
_BATCH = "'b0000000000000000000000000000001'"
_LOADED_AT = "TIMESTAMPTZ '2019-01-15 00:00:00+00'"


def _in_window(start: str | None, end: str | None) -> str:
    if start is None and end is None:
        return "true"
    parts = ["observed_at IS NOT NULL"]
    if start is not None:
        parts.append(f"({start} IS NULL OR observed_at >= {start})" if start == _MARK
                     else f"observed_at >= {start}")
    if end is not None:
        parts.append(f"observed_at <= {end}")
    return " AND ".join(parts)


def _load(start: str | None, end: str | None, gated: bool = True, full: bool = False) -> str:
    """Raw table after a load over a window (upsert, or replace when full)."""
    w = _in_window(start, end)
    gate = (f"""(SELECT round_even(count(rejection_reason)::DOUBLE / greatest(count(*), 1), 6) < 0.01
                  AND count(*) - count(rejection_reason) > 0 FROM validated WHERE {w})"""
            if gated else "true")
    ctes = _IDS + f""",
upd AS (SELECT * FROM ids WHERE {w} AND {gate}),
loaded AS (
  SELECT u.observation_id, u.observed_at, u.holiday, u.temp_kelvin, u.rain_1h, u.snow_1h,
    u.clouds_all, u.weather_main, u.weather_description, u.traffic_volume,
    {'u.source_row_number' if full else 'coalesce(r.source_row_number, u.source_row_number)'}
      AS source_row_number,
    {_BATCH} AS batch_id, {_LOADED_AT} AS ingested_at
  FROM upd u LEFT JOIN raw_observations r USING (observation_id)
),
after_load AS (
  SELECT * FROM raw_observations
  WHERE {'NOT ' + gate if full else 'observation_id NOT IN (SELECT observation_id FROM upd)'}
  UNION ALL SELECT * FROM loaded
)"""
    return ctes


INGEST_INCREMENTAL = _with(_load(_MARK, None), "SELECT * FROM after_load")
INGEST_RESTART = INGEST_INCREMENTAL
UPSERT_OBSERVATIONS = _with(_load(_MARK, None, gated=False), "SELECT * FROM after_load")
INGEST_FULL_REFRESH = _with(_load(None, None, full=True), "SELECT * FROM after_load")
INGEST_BACKFILL = _with(_load("TIMESTAMP '2016-03-01 00:00:00'", "TIMESTAMP '2016-03-31 23:00:00'"),
                        "SELECT * FROM after_load")

DAILY_WAREHOUSE_RUN = _with(_load(_MARK, None) + "," + _STAGING_TEMPLATE.format(raw="after_load")
                            + _FACT_TEMPLATE, f"""
SELECT count(*) AS observations, min(observation_date) AS min_date,
  max(observation_date) AS max_date,
  {_round('sum(traffic_volume)', 'count(*)', 0)} AS avg_traffic_volume,
  {_round(_HEAVY, 'count(*)', 1, 100)} AS heavy_traffic_rate
FROM fct
""")

INCREMENTAL_WINDOW = _with(_VALIDATED, f"""
SELECT file_name, line_number, observed_at, rejection_reason FROM validated
WHERE {_in_window(_MARK, None)}
""")

BACKFILL_WINDOW = _with(_VALIDATED, """
SELECT file_name, line_number, observed_at,
  TIMESTAMP '2016-03-01 00:00:00' AS effective_start, TIMESTAMP '2016-03-31 23:00:00' AS effective_end
FROM validated
WHERE observed_at BETWEEN TIMESTAMP '2016-03-01 00:00:00' AND TIMESTAMP '2016-03-31 23:00:00'
""")

NONEMPTY_GUARD = _with(_VALIDATED, """
SELECT count(*) AS window_rows, count(*) - count(rejection_reason) AS accepted_rows,
  count(*) > 0 AND count(*) - count(rejection_reason) > 0 AS passed,
  CASE WHEN count(*) > 0 AND count(*) - count(rejection_reason) > 0 THEN NULL
       ELSE 'No valid rows fall inside the requested processing window' END AS message
FROM validated WHERE observed_at >= TIMESTAMP '2030-01-01 00:00:00'
""")

_SUMMARY_ALL = """
summary AS (
  SELECT count(*) AS window_rows, count(*) - count(rejection_reason) AS accepted_rows,
    count(rejection_reason) AS rejected_rows,
    round_even(count(rejection_reason)::DOUBLE / greatest(count(*), 1), 6) AS rejection_rate,
    (SELECT count(DISTINCT observation_id) FROM ids) AS distinct_observations
  FROM validated
)"""

QUALITY_GATE = _with(_IDS + "," + _SUMMARY_ALL, f"""
SELECT {_BATCH} AS batch_id, 'rejection_rate_below_1_percent' AS check_name,
  CAST(rejection_rate AS DECIMAL(18,6)) AS check_value, CAST(0.01 AS DECIMAL(18,6)) AS threshold,
  rejection_rate < 0.01 AS passed FROM summary
UNION ALL SELECT {_BATCH}, 'accepted_rows_positive', CAST(accepted_rows AS DECIMAL(18,6)),
  CAST(1 AS DECIMAL(18,6)), accepted_rows > 0 FROM summary
UNION ALL SELECT {_BATCH}, 'observation_ids_are_unique', CAST(distinct_observations AS DECIMAL(18,6)),
  CAST(accepted_rows AS DECIMAL(18,6)), distinct_observations = accepted_rows FROM summary
""")

LOAD_METRICS = _with(_IDS + "," + _SUMMARY_ALL, """
SELECT 'traffic_ingestion_rows' AS metric, 'source' AS state, CAST(window_rows AS DOUBLE) AS value
  FROM summary
UNION ALL SELECT 'traffic_ingestion_rows', 'accepted', CAST(accepted_rows AS DOUBLE) FROM summary
UNION ALL SELECT 'traffic_ingestion_rows', 'rejected', CAST(rejected_rows AS DOUBLE) FROM summary
UNION ALL SELECT 'traffic_ingestion_rejection_rate', NULL, rejection_rate FROM summary
UNION ALL SELECT 'traffic_warehouse_raw_rows', NULL, CAST(count(*) AS DOUBLE) FROM raw_observations
""")

RUN_RECORD = _with(_VALIDATED, f"""
SELECT {_BATCH} AS batch_id, 'road_ingest_main' AS pipeline_name, 'incremental' AS run_mode,
  TIMESTAMPTZ '2019-01-15 00:00:00+00' AS started_at, TIMESTAMPTZ '2019-01-15 00:10:00+00' AS finished_at,
  (SELECT count(*) FROM validated) AS source_rows,
  count(*) AS window_rows, count(*) - count(rejection_reason) AS accepted_rows,
  count(rejection_reason) AS rejected_rows,
  CAST(round_even(count(rejection_reason)::DOUBLE / greatest(count(*), 1), 6) AS DECIMAL(10,6))
    AS rejection_rate,
  {_MARK} AS start_at, CAST(NULL AS TIMESTAMP) AS end_at, 'success' AS status
FROM validated WHERE {_in_window(_MARK, None)}
""")

LATE_ROWS = _with(_VALIDATED, f"""
SELECT file_name, max(site_id) AS site_id, max(landed_at) AS landed_at, count(*) AS late_rows,
  min(observed_at) AS oldest_observed_at, max(observed_at) AS newest_late_observed_at
FROM validated WHERE observed_at IS NOT NULL AND observed_at < {_MARK}
GROUP BY file_name
""")

ADVANCE_MARK = _with(_CLEAN, f"""
SELECT 'road_ingest_main' AS pipeline_name,
  greatest((SELECT max(last_event_at) FROM load_marks WHERE pipeline_name = 'road_ingest_main'),
           (SELECT max(observed_at) FROM clean
            WHERE observed_at >= TIMESTAMP '2018-01-01 00:00:00')) AS last_event_at,
  {_BATCH} AS last_batch_id, {_LOADED_AT} AS updated_at
UNION ALL
SELECT * FROM load_marks WHERE pipeline_name <> 'road_ingest_main'
""")

QUARANTINE_SINK = _with(_VALIDATED, """
SELECT holiday, temp, rain_1h, snow_1h, clouds_all, weather_main, weather_description, date_time,
  traffic_volume, file_name, site_id, landed_at, line_number AS source_row_number, observed_at,
  rejection_reason, 'q0000000000000000000000000000001' AS batch_id
FROM validated WHERE rejection_reason IS NOT NULL
""")

MODEL_FULL_REBUILD = FACT_ROWS
MODEL_REFRESH = FACT_ROWS
FACT_MERGE = FACT_ROWS

DASHBOARD_EXTRACT = _with(_FACT, f"""
SELECT 'success' AS status, count(*) AS observations, min(observation_date) AS min_date,
  max(observation_date) AS max_date,
  CAST({_round('sum(traffic_volume)', 'count(*)', 0)} AS DOUBLE) AS avg_traffic_volume,
  CAST({_round(_HEAVY, 'count(*)', 1, 100)} AS DOUBLE) AS heavy_traffic_rate
FROM fct
""")

_ALL_LANDINGS = f"""
landings AS (SELECT DISTINCT * FROM road_readings),
lvalid AS (
  SELECT *, {_REASON} AS rejection_reason FROM (
    SELECT {_PARSED_FIELDS} FROM landings))"""

STREAM_QUARANTINE = _with(_ALL_LANDINGS, """
SELECT file_name, landed_at, line_number, site_id, rejection_reason
FROM lvalid WHERE rejection_reason IS NOT NULL
""")

STREAM_EVENT_MARK = _with(_ALL_LANDINGS, """
SELECT count(DISTINCT (file_name, landed_at)) AS deliveries, count(*) AS rows_seen,
  count(*) - count(rejection_reason) AS rows_accepted,
  max(observed_at) FILTER (WHERE rejection_reason IS NULL) AS last_event_at,
  max(landed_at) AS last_landed_at
FROM lvalid
""")

STREAM_HOURLY_PATTERNS = HOURLY_PATTERNS

STREAM_INGEST = _with(_ALL_LANDINGS + f""",
lclean AS (
  SELECT file_name, landed_at, line_number AS source_row_number, observed_at, holiday,
         temp AS temp_kelvin, rain_1h, snow_1h,
         CAST(trunc(clouds_all) AS INTEGER) AS clouds_all,
         weather_main, weather_description,
         CAST(trunc(traffic_volume) AS INTEGER) AS traffic_volume
  FROM lvalid WHERE rejection_reason IS NULL
),
lids AS (
  SELECT *, substr(sha256(concat_ws('|',
      strftime(observed_at, '%Y-%m-%d %H:%M:%S'), holiday,
      {_plain('temp_kelvin')}, {_plain('rain_1h')}, {_plain('snow_1h')},
      CAST(clouds_all AS VARCHAR), weather_main, weather_description,
      CAST(traffic_volume AS VARCHAR), CAST(source_row_number AS VARCHAR), file_name)), 1, 32)
    AS observation_id
  FROM lclean
),
gates AS (
  SELECT v.file_name, v.landed_at,
    round_even(count(v.rejection_reason)::DOUBLE / greatest(count(*), 1), 6) < 0.01
      AND count(*) - count(v.rejection_reason) > 0
      AND (SELECT count(DISTINCT i.observation_id) FROM lids i
           WHERE i.file_name = v.file_name AND i.landed_at = v.landed_at)
          = count(*) - count(v.rejection_reason) AS passed
  FROM lvalid v GROUP BY v.file_name, v.landed_at
),
ranked AS (
  SELECT i.*, row_number() OVER (PARTITION BY observation_id
                                 ORDER BY i.landed_at DESC, i.file_name DESC) AS pick
  FROM lids i JOIN gates g ON i.file_name = g.file_name AND i.landed_at = g.landed_at
  WHERE g.passed
),
upd AS (SELECT * FROM ranked WHERE pick = 1)
""", """
SELECT * FROM raw_observations WHERE observation_id NOT IN (SELECT observation_id FROM upd)
UNION ALL
SELECT u.observation_id, u.observed_at, u.holiday, u.temp_kelvin, u.rain_1h, u.snow_1h,
  u.clouds_all, u.weather_main, u.weather_description, u.traffic_volume,
  coalesce(r.source_row_number, u.source_row_number) AS source_row_number,
  md5(u.file_name || '|' || strftime(u.landed_at, '%Y-%m-%d %H:%M:%S.%f')) AS batch_id,
  u.landed_at AS ingested_at
FROM upd u LEFT JOIN raw_observations r USING (observation_id)
""")

FILE_MANIFEST = """
SELECT path, modification_time, CAST(octet_length(content) AS BIGINT) AS bytes,
  sha256(content) AS sha256
FROM archive_files
"""

CHANGED_FILES = """
WITH m AS (SELECT path, modification_time, sha256(content) AS sha256 FROM archive_files),
l AS (SELECT *, lag(sha256) OVER (PARTITION BY path ORDER BY modification_time) AS prev FROM m)
SELECT path, modification_time, sha256,
  CASE WHEN prev IS NULL THEN 'new' ELSE 'changed' END AS reason
FROM l WHERE prev IS NULL OR prev <> sha256
"""

DATA_TESTS = _with(_FACT + """,
nn AS (
  SELECT 'staging' AS model, 'observation_id' AS column_name,
         count(*) FILTER (WHERE observation_id IS NULL) AS failures FROM stg
  UNION ALL SELECT 'staging', 'observed_at', count(*) FILTER (WHERE observed_at IS NULL) FROM stg
  UNION ALL SELECT 'staging', 'weather_key', count(*) FILTER (WHERE weather_key IS NULL) FROM stg
  UNION ALL SELECT 'staging', 'traffic_volume', count(*) FILTER (WHERE traffic_volume IS NULL) FROM stg
  UNION ALL SELECT 'dim_weather', 'weather_key', count(*) FILTER (WHERE weather_key IS NULL) FROM dim_weather
  UNION ALL SELECT 'dim_date', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM dim_date
  UNION ALL SELECT 'fact', 'observation_id', count(*) FILTER (WHERE observation_id IS NULL) FROM fct
  UNION ALL SELECT 'fact', 'traffic_volume', count(*) FILTER (WHERE traffic_volume IS NULL) FROM fct
),
uq AS (
  SELECT 'staging' AS model, 'observation_id' AS column_name,
    (SELECT count(*) FROM (SELECT observation_id FROM stg WHERE observation_id IS NOT NULL
                           GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'dim_weather', 'weather_key',
    (SELECT count(*) FROM (SELECT weather_key FROM dim_weather WHERE weather_key IS NOT NULL
                           GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_date', 'date_key',
    (SELECT count(*) FROM (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL
                           GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact', 'observation_id',
    (SELECT count(*) FROM (SELECT observation_id FROM fct WHERE observation_id IS NOT NULL
                           GROUP BY 1 HAVING count(*) > 1))
),
av AS (
  SELECT 'staging' AS model, 'traffic_state' AS column_name, count(*) AS failures
  FROM (SELECT DISTINCT traffic_state FROM stg
        WHERE traffic_state IS NOT NULL AND traffic_state NOT IN ('light', 'moderate', 'heavy'))
),
rel AS (
  SELECT 'fact' AS model, 'weather_key' AS column_name,
    (SELECT count(*) FROM fct WHERE weather_key IS NOT NULL
       AND weather_key NOT IN (SELECT weather_key FROM dim_weather WHERE weather_key IS NOT NULL))
       AS failures
  UNION ALL SELECT 'fact', 'observation_date',
    (SELECT count(*) FROM fct WHERE observation_date IS NOT NULL
       AND observation_date NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL))
),
all_tests AS (
  SELECT *, 'not_null' AS test FROM nn UNION ALL SELECT *, 'unique' FROM uq
  UNION ALL SELECT *, 'accepted_values' FROM av UNION ALL SELECT *, 'relationships' FROM rel
)""", """
SELECT model, column_name, test, failures,
  CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM all_tests
""")

MART_CONSISTENCY = _with(_WEATHER_IMPACT + "," + _HOURLY + "," + _CONGESTION + """,
reconciled AS (
  SELECT 'hourly_count' AS check_name, (SELECT count(*) FROM fct) AS expected,
    (SELECT CAST(sum(observation_count) AS BIGINT) FROM hourly) AS actual
  UNION ALL SELECT 'congestion_count', (SELECT count(*) FROM fct),
    (SELECT CAST(sum(observation_count) AS BIGINT) FROM congestion)
  UNION ALL SELECT 'weather_count',
    (SELECT count(*) FROM fct f JOIN dim_weather d ON f.weather_key = d.weather_key),
    (SELECT CAST(sum(observation_count) AS BIGINT) FROM weather_impact)
  UNION ALL SELECT 'hourly_groups',
    (SELECT count(*) FROM (SELECT DISTINCT hour_of_day, is_weekend FROM fct)),
    (SELECT count(*) FROM hourly)
  UNION ALL SELECT 'congestion_groups',
    (SELECT count(*) FROM (SELECT DISTINCT iso_day_of_week, hour_of_day FROM fct)),
    (SELECT count(*) FROM congestion)
)""", "SELECT *, expected = actual AS passed FROM reconciled")

#: Queries with a SQL statement, by query name.
BY_QUERY = {
    "parse_times": PARSE_TIMES,
    "parse_measures": PARSE_MEASURES,
    "clean_labels": CLEAN_LABELS,
    "time_window": TIME_WINDOW,
    "rejection_reasons": REJECTION_REASONS,
    "clean_rows": CLEAN_ROWS,
    "row_fingerprint": ROW_FINGERPRINT,
    "batch_summary": BATCH_SUMMARY,
    "site_rejection_rates": SITE_REJECTION_RATES,
    "rejections_by_file": REJECTIONS_BY_FILE,
    "repeated_readings": REPEATED_READINGS,
    "label_variants": LABEL_VARIANTS,
    "duplicate_deliveries": DUPLICATE_DELIVERIES,
    "staging": STAGING,
    "fact_rows": FACT_ROWS,
    "dim_date": DIM_DATE,
    "dim_weather": DIM_WEATHER,
    "hourly_patterns": HOURLY_PATTERNS,
    "site_hourly_patterns": SITE_HOURLY_PATTERNS,
    "site_coverage": SITE_COVERAGE,
    "congestion_episodes": CONGESTION_EPISODES,
    "weather_effect": WEATHER_EFFECT,
    "volume_growth": VOLUME_GROWTH,
    "unusual_readings": UNUSUAL_READINGS,
    "withdraw_batch": WITHDRAW_BATCH,
    "hourly_report": HOURLY_REPORT,
    "weather_impact": WEATHER_IMPACT,
    "weather_report": WEATHER_REPORT,
    "congestion_profile": CONGESTION_PROFILE,
    "congestion_report": CONGESTION_REPORT,
    "top_weather": TOP_WEATHER,
    "monthly_volume": MONTHLY_VOLUME,
    "holiday_volume": HOLIDAY_VOLUME,
    "weather_key_collisions": WEATHER_KEY_COLLISIONS,
    "fact_delta": FACT_DELTA,
    "check_not_null": CHECK_NOT_NULL,
    "check_unique": CHECK_UNIQUE,
    "check_accepted_values": CHECK_ACCEPTED_VALUES,
    "check_relationships": CHECK_RELATIONSHIPS,
    "check_summary": CHECK_SUMMARY,
    "totals": TOTALS,
    "hourly_curve": HOURLY_CURVE,
    "table_profile": TABLE_PROFILE,
    "recent_runs": RECENT_RUNS,
    "quality_history": QUALITY_HISTORY,
    "current_mark": CURRENT_MARK,
    "batch_reconciliation": BATCH_RECONCILIATION,
    "ingest_incremental": INGEST_INCREMENTAL,
    "ingest_restart": INGEST_RESTART,
    "upsert_observations": UPSERT_OBSERVATIONS,
    "ingest_full_refresh": INGEST_FULL_REFRESH,
    "ingest_backfill": INGEST_BACKFILL,
    "incremental_window": INCREMENTAL_WINDOW,
    "backfill_window": BACKFILL_WINDOW,
    "nonempty_guard": NONEMPTY_GUARD,
    "quality_gate": QUALITY_GATE,
    "load_metrics": LOAD_METRICS,
    "run_record": RUN_RECORD,
    "late_rows": LATE_ROWS,
    "advance_mark": ADVANCE_MARK,
    "quarantine_sink": QUARANTINE_SINK,
    "model_full_rebuild": MODEL_FULL_REBUILD,
    "dashboard_extract": DASHBOARD_EXTRACT,
    "stream_quarantine": STREAM_QUARANTINE,
    "stream_event_mark": STREAM_EVENT_MARK,
    "stream_hourly_patterns": STREAM_HOURLY_PATTERNS,
    "stream_ingest": STREAM_INGEST,
    "file_manifest": FILE_MANIFEST,
    "changed_files": CHANGED_FILES,
    "data_tests": DATA_TESTS,
    "mart_consistency": MART_CONSISTENCY,
}
