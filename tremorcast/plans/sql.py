"""SQL fragments shared by the reference statements of the plans.

They are written for DuckDB over the input tables registered as views
under their own names.
"""

# White space trimmed from text fields (same class as the Spark jobs).
WS = r"[\t\n\x0B\f\r\p{Z}\x{FEFF}]"
# Decimal text: optional sign, digits with an optional point, optional exponent.
DEC = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trim_ws(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def ascii_upper(expr: str) -> str:
    return f"translate({expr}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


def export_key(state: str, year: str, month: str) -> str:
    return f"({state} || '#' || CAST({year} AS VARCHAR) || '#' || lpad(CAST({month} AS VARCHAR), 2, '0'))"


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Great-circle distance on a sphere of radius 6371 km."""
    return (
        f"2 * 6371 * asin(sqrt(least(1, pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a})) "
        f"* cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))"
    )


LOADED_HISTORY = f"""
SELECT state, year, month, quake_count,
       CASE WHEN regexp_matches(t, '{DEC}') OR regexp_matches(t, '^[+-]?(nan|inf|infinity)$', 'i')
            THEN CAST(t AS DOUBLE) END AS max_mag,
       label_quake_ge_4
FROM (SELECT *, {trim_ws('max_mag')} AS t FROM state_month_history)
"""

CLEAN_HISTORY = f"""
SELECT * FROM ({LOADED_HISTORY})
WHERE state IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND quake_count IS NOT NULL
  AND max_mag IS NOT NULL AND label_quake_ge_4 IS NOT NULL AND NOT isnan(max_mag) AND NOT isinf(max_mag)
"""

LAST_YEAR = f"(SELECT max(year) FROM ({CLEAN_HISTORY}))"

CALENDAR = f"""
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month
FROM (SELECT unnest(range({LAST_YEAR} + 1, 2041)) AS y) ys, (SELECT unnest(range(1, 13)) AS m) ms
"""

GRID = f"""
SELECT s.state, c.year, c.month, CAST(0 AS BIGINT) AS quake_count, CAST(0.0 AS DOUBLE) AS max_mag,
       CAST(0 AS INTEGER) AS label_quake_ge_4
FROM (SELECT DISTINCT state FROM ({CLEAN_HISTORY})) s, ({CALENDAR}) c
"""

EXTENDED = f"""
SELECT state, year, month, quake_count, max_mag, label_quake_ge_4, false AS is_future FROM ({CLEAN_HISTORY})
UNION ALL
SELECT state, year, month, quake_count, max_mag, label_quake_ge_4, true AS is_future FROM ({GRID})
"""

SPLIT = f"""
SELECT *, CASE WHEN ('0x' || substr(md5('42#' || rowkey), 1, 8))::BIGINT % 100 < 80
               THEN 'train' ELSE 'test' END AS split
FROM (SELECT *, {export_key('state', 'year', 'month')} AS rowkey FROM ({CLEAN_HISTORY}))
"""

# Stand-in score of a panel row: a fixed function of its key.
STAND_IN_SCORE = "CAST((ord(state[1]) * 31 + year * 7 + month * 13) % 1000 AS DOUBLE) / 1000"

LIVE_EVENTS = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) AS rn FROM quake_events
) WHERE rn = 1 AND status <> 'deleted'
"""

LATEST_REVISIONS = """
SELECT event_id, source_code, state, zone_id, event_time, updated_at, ingested_at, mag, mag_type,
       depth_km, latitude, longitude, place, status
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) AS rn FROM quake_events)
WHERE rn = 1
"""

STATE_PANEL = f"""
SELECT st AS state, CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month,
       count(*) AS quake_count, max(CASE WHEN NOT isnan(mag) THEN mag END) AS max_mag,
       CAST(CASE WHEN max(CASE WHEN NOT isnan(mag) THEN mag END) >= 4.0 THEN 1 ELSE 0 END AS INTEGER)
         AS label_quake_ge_4
FROM (SELECT *, {ascii_upper(trim_ws('state'))} AS st FROM ({LIVE_EVENTS}))
WHERE st IS NOT NULL AND st <> ''
GROUP BY 1, 2, 3
"""

ZONE_PANEL = f"""
SELECT p.zone_id, z.state, p.year, p.month, p.quake_count, p.max_mag, p.label_quake_ge_4
FROM (
  SELECT zone_id, CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month,
         count(*) AS quake_count, max(CASE WHEN NOT isnan(mag) THEN mag END) AS max_mag,
         CAST(CASE WHEN max(CASE WHEN NOT isnan(mag) THEN mag END) >= 4.0 THEN 1 ELSE 0 END AS INTEGER)
           AS label_quake_ge_4
  FROM ({LIVE_EVENTS}) WHERE zone_id IS NOT NULL GROUP BY 1, 2, 3
) p LEFT JOIN seismic_zones z ON p.zone_id = z.zone_id
"""

# Text-profile request fields, keys and flags.
REQUEST_FIELDS = f"""
SELECT *,
  (state_text = '' OR year_text = '' OR month_text = '') AS incomplete_text,
  (state IS NULL OR year_typed IS NULL OR month_typed IS NULL) AS incomplete_typed,
  CASE WHEN state_text <> '' AND year_text <> '' AND month_text <> ''
       THEN state_text || '#' || year_text || '#' ||
            CASE WHEN length(month_text) >= 2 THEN month_text ELSE lpad(month_text, 2, '0') END END AS key_text,
  CASE WHEN state_typed IS NOT NULL AND year_typed IS NOT NULL AND month_typed IS NOT NULL
       THEN state_typed || '#' || CAST(year_typed AS VARCHAR) || '#' ||
            CASE WHEN month_typed BETWEEN 0 AND 9 THEN '0' || CAST(month_typed AS VARCHAR)
                 ELSE CAST(month_typed AS VARCHAR) END END AS key_typed,
  state_text IN (SELECT code FROM state_codes WHERE lower48) AS in_domain
FROM (
  SELECT *,
    {trim_ws("upper(coalesce(state, ''))")} AS state_text,
    {trim_ws("coalesce(year, '')")} AS year_text,
    {trim_ws("coalesce(month, '')")} AS month_text,
    upper(state) AS state_typed,
    CASE WHEN regexp_matches(yr, '^[+-]?[0-9]+$') THEN TRY_CAST(yr AS INTEGER) END AS year_typed,
    CASE WHEN regexp_matches(mo, '^[+-]?[0-9]+$') THEN TRY_CAST(mo AS INTEGER) END AS month_typed
  FROM (SELECT *, regexp_replace(year, '{WS}', '', 'g') AS yr, regexp_replace(month, '{WS}', '', 'g') AS mo
        FROM lookup_requests)
)
"""

CLASSIFIED_REQUESTS = f"""
SELECT *,
  CASE WHEN incomplete_text THEN 'incomplete' WHEN NOT in_domain THEN 'invalid_state'
       WHEN key_text NOT IN (SELECT rowkey FROM serving_cells) THEN 'not_found' ELSE 'ok' END AS status_text,
  CASE WHEN incomplete_typed THEN 'incomplete'
       WHEN key_typed NOT IN (SELECT rowkey FROM serving_cells) THEN 'not_found' ELSE 'ok' END AS status_typed
FROM ({REQUEST_FIELDS})
"""

# Store cells -------------------------------------------------------------

LATEST_CELLS = """
SELECT rowkey,
  arg_max(value, seq) FILTER (WHERE "column" = 's:quake_count') AS quake_count_raw,
  arg_max(value, seq) FILTER (WHERE "column" = 's:max_mag') AS max_mag_raw,
  arg_max(value, seq) FILTER (WHERE "column" = 's:label_quake_ge_4') AS label_raw,
  arg_max(value, seq) FILTER (WHERE "column" = 's:pred_prob_ge_4') AS prob_raw
FROM serving_cells GROUP BY rowkey
"""

# A Java double literal: sign, NaN, Infinity, or decimal with an optional type suffix.
JAVA_DOUBLE = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)$"


def signed64(raw: str) -> str:
    u = f"('0x' || substr(hex({raw}), 1, 16))::UBIGINT"
    return (
        f"CAST(CASE WHEN {u} >= 9223372036854775808 THEN CAST({u} AS HUGEINT) - 18446744073709551616 "
        f"ELSE CAST({u} AS HUGEINT) END AS BIGINT)"
    )


def signed32(raw: str) -> str:
    u = f"('0x' || substr(hex({raw}), 1, 8))::UBIGINT"
    return f"CAST(CASE WHEN {u} >= 2147483648 THEN CAST({u} AS BIGINT) - 4294967296 ELSE CAST({u} AS BIGINT) END AS INTEGER)"


def ieee64(raw: str) -> str:
    u = f"('0x' || substr(hex({raw}), 1, 16))::UBIGINT"
    e = f"(({u} >> 52) & 2047)"
    m = f"({u} & 4503599627370495)"
    mag = (
        f"CASE WHEN {e} = 0 THEN CAST({m} AS DOUBLE) * pow(2.0, -1074) "
        f"WHEN {e} = 2047 THEN CASE WHEN {m} = 0 THEN 'inf'::DOUBLE ELSE 'nan'::DOUBLE END "
        f"ELSE CAST({m} + 4503599627370496 AS DOUBLE) * pow(2.0, CAST({e} AS INTEGER) - 1075) END"
    )
    return f"(CASE WHEN ({u} >> 63) = 1 THEN -({mag}) ELSE ({mag}) END)"


def fixed_number(raw: str) -> str:
    t = trim_ws(f"try(decode({raw}))")
    return (
        f"CASE WHEN {raw} IS NULL THEN 0.0 WHEN {t} = '' THEN 0.0 "
        f"WHEN regexp_matches({t}, '{DEC}') THEN CAST({t} AS DOUBLE) END"
    )


def _java_trim(raw: str) -> str:
    return f"regexp_replace(try(decode({raw})), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _java_double(raw: str) -> str:
    t = _java_trim(raw)
    return f"CASE WHEN regexp_matches({t}, '{JAVA_DOUBLE}') THEN CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE) END"


def sniff_long(raw: str) -> str:
    t = _java_trim(raw)
    d = _java_double(raw)
    trunc = (
        f"CASE WHEN isnan({d}) THEN 0 WHEN {d} >= 9.223372036854775807e18 THEN 9223372036854775807 "
        f"WHEN {d} <= -9.223372036854775808e18 THEN -9223372036854775808 ELSE CAST(trunc({d}) AS BIGINT) END"
    )
    return (
        f"CASE WHEN {raw} IS NULL THEN 0 WHEN octet_length({raw}) = 8 THEN {signed64(raw)} "
        f"WHEN {t} = '' THEN 0 "
        f"WHEN regexp_matches({t}, '^[+-]?[0-9]+$') AND TRY_CAST({t} AS BIGINT) IS NOT NULL THEN TRY_CAST({t} AS BIGINT) "
        f"WHEN {d} IS NOT NULL THEN {trunc} ELSE 0 END"
    )


def sniff_int(raw: str) -> str:
    t = _java_trim(raw)
    d = _java_double(raw)
    trunc = (
        f"CASE WHEN isnan({d}) THEN 0 WHEN {d} >= 2147483648.0 THEN 2147483647 "
        f"WHEN {d} <= -2147483648.0 THEN -2147483648 ELSE CAST(trunc({d}) AS INTEGER) END"
    )
    return (
        f"CAST(CASE WHEN {raw} IS NULL THEN 0 WHEN octet_length({raw}) = 4 THEN {signed32(raw)} "
        f"WHEN {t} = '' THEN 0 "
        f"WHEN regexp_matches({t}, '^[+-]?[0-9]+$') AND TRY_CAST({t} AS INTEGER) IS NOT NULL THEN TRY_CAST({t} AS INTEGER) "
        f"WHEN {d} IS NOT NULL THEN {trunc} ELSE 0 END AS INTEGER)"
    )


def sniff_double(raw: str) -> str:
    return (
        f"CASE WHEN {raw} IS NULL THEN 0.0 WHEN octet_length({raw}) = 8 THEN {ieee64(raw)} "
        f"ELSE coalesce({_java_double(raw)}, 0.0) END"
    )


_LABEL_D = fixed_number("label_raw")

FIXED_DECODED = f"""
SELECT rowkey, quake_count, max_mag, label_quake_ge_4, pred_prob_ge_4,
       (quake_count IS NULL OR max_mag IS NULL OR label_quake_ge_4 IS NULL OR pred_prob_ge_4 IS NULL) AS decode_error
FROM (
  SELECT rowkey,
    CASE WHEN quake_count_raw IS NULL THEN 0
         WHEN octet_length(quake_count_raw) >= 8 THEN {signed64('quake_count_raw')} END AS quake_count,
    {fixed_number('max_mag_raw')} AS max_mag,
    CASE WHEN ({_LABEL_D}) = floor({_LABEL_D}) AND ({_LABEL_D}) BETWEEN -2147483648 AND 2147483647
         THEN CAST({_LABEL_D} AS INTEGER) END AS label_quake_ge_4,
    {fixed_number('prob_raw')} AS pred_prob_ge_4
  FROM ({LATEST_CELLS})
)
"""

SNIFFED_DECODED = f"""
SELECT rowkey,
  {sniff_long('quake_count_raw')} AS quake_count,
  {sniff_double('max_mag_raw')} AS max_mag,
  {sniff_int('label_raw')} AS label_quake_ge_4,
  {sniff_double('prob_raw')} AS pred_prob_ge_4
FROM ({LATEST_CELLS})
"""


def two_decimals_half_away(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) THEN 'NaN' "
        f"WHEN {x} = 'inf'::DOUBLE THEN 'Infinity' WHEN {x} = '-inf'::DOUBLE THEN '-Infinity' "
        f"WHEN {x} = 0 THEN '0.00' "
        f"WHEN (abs({x}) * 8) % 2 = 1 THEN printf('%.2f', {x} + sign({x}) * 0.001) "
        f"ELSE printf('%.2f', {x}) END"
    )


def java_double_text(x: str) -> str:
    """Java's printing of a double with shortest round-trip digits."""
    s = f"CAST({x} AS VARCHAR)"
    a = f"ltrim({s}, '-')"
    sign = f"CASE WHEN starts_with({s}, '-') THEN '-' ELSE '' END"
    mant = f"split_part({a}, 'e', 1)"
    ip = f"split_part({a}, '.', 1)"
    fp = f"split_part({a}, '.', 2)"
    raw_digits = (
        f"CASE WHEN contains({a}, 'e') THEN replace({mant}, '.', '') "
        f"WHEN {ip} <> '0' THEN {ip} || {fp} ELSE ltrim({fp}, '0') END"
    )
    digits = f"coalesce(nullif(rtrim({raw_digits}, '0'), ''), '0')"
    exp = (
        f"CAST(CASE WHEN contains({a}, 'e') THEN CAST(split_part({a}, 'e', 2) AS INTEGER) "
        f"WHEN {ip} <> '0' THEN length({ip}) - 1 "
        f"ELSE -(length({fp}) - length(ltrim({fp}, '0')) + 1) END AS INTEGER)"
    )
    plain = (
        f"CASE WHEN ({exp}) >= 0 THEN rpad(substr({digits}, 1, ({exp}) + 1), ({exp}) + 1, '0') || '.' || "
        f"coalesce(nullif(substr({digits}, ({exp}) + 2), ''), '0') "
        f"ELSE '0.' || repeat('0', -({exp}) - 1) || {digits} END"
    )
    sci = (
        f"substr({digits}, 1, 1) || '.' || coalesce(nullif(substr({digits}, 2), ''), '0') || 'E' || "
        f"CAST({exp} AS VARCHAR)"
    )
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) THEN 'NaN' "
        f"WHEN {x} = 'inf'::DOUBLE THEN 'Infinity' WHEN {x} = '-inf'::DOUBLE THEN '-Infinity' "
        f"WHEN {x} = 0 THEN {sign} || '0.0' "
        f"WHEN abs({x}) >= 0.001 AND abs({x}) < 10000000 THEN {sign} || ({plain}) "
        f"ELSE {sign} || ({sci}) END"
    )


def two_decimals_half_even(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) THEN 'NaN' "
        f"WHEN {x} = 'inf'::DOUBLE THEN '∞' WHEN {x} = '-inf'::DOUBLE THEN '-∞' "
        f"ELSE printf('%.2f', {x}) END"
    )
