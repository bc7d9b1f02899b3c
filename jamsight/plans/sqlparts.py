"""Shared DuckDB SQL fragments for the reference SQL of the queries.

The reference SQL states each query's result directly over the tables
(registered as views under their table names), independently of the Spark
code, and the tests compare the two.
"""

from jamsight.functions.spatial import (TUPLE_HASH_MINUS_ONE, TUPLE_HASH_PAIR_ADDEND,
                                        TUPLE_HASH_PRIME_1, TUPLE_HASH_PRIME_2, TUPLE_HASH_SEED)
from jamsight.functions.tokens import MISSING_TOKENS

TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def street_ok(col: str = "street") -> str:
    return f"({col} IS NOT NULL AND {col} <> '' AND {col} NOT IN ({TOKENS_SQL}))"


def not_nan(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}))"


def _json_number(field: str) -> str:
    text = f"regexp_replace(json_extract_string(value, '$.{field}'), '^\\s+|\\s+$', '', 'g')"
    return (f"(CASE WHEN json_type(value, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN json_extract(value, '$.{field}')::DOUBLE "
            f"WHEN json_type(value, '$.{field}') = 'VARCHAR' AND regexp_full_match({text}, "
            f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({text} AS DOUBLE) END)")


def _finite(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


# Valid feed events: each (partition, offset) once, decoded by the feed's rules.
FEED_EVENTS_CTE = f"""
feed_records AS (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM traffic_messages
),
feed_parsed AS (
    SELECT kafka_partition, kafka_offset, broker_ts AS ts,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                AND json_type(value, '$.Street') = 'VARCHAR'
                THEN json_extract_string(value, '$.Street') END AS street,
           {_finite(_json_number('Severity'))} AS severity,
           {_finite(_json_number('Start_Lat'))} AS lat,
           {_finite(_json_number('Start_Lng'))} AS lng,
           {_finite(_json_number('Visibility'))} AS visibility,
           json_valid(value) AND json_type(value) = 'OBJECT' AS is_object
    FROM feed_records
),
feed_events AS (
    SELECT kafka_partition, kafka_offset, ts, street, severity, lat, lng, visibility
    FROM feed_parsed
    WHERE is_object AND street IS NOT NULL AND severity IS NOT NULL AND lat IS NOT NULL
          AND lng IS NOT NULL
)"""

_M = 18446744073709551616  # 2**64
_H = 9223372036854775808  # 2**63


def _unsigned(e: str) -> str:
    return f"((({e}) % {_M} + {_M}) % {_M})"


def _signed(u: str) -> str:
    return f"(CASE WHEN {u} >= {_H} THEN {u} - {_M} ELSE {u} END)"


def bucket_ctes(src: str, out: str, x: str = "cell_x", y: str = "cell_y", buckets: int = 3) -> str:
    """CTEs adding ``bucket`` to ``src``: CPython's hash of (x, y) in 128-bit integers."""
    def lane(v):
        return f"(CASE WHEN {v} = -1 THEN -2 ELSE {v} END)::HUGEINT"

    def step(acc, v):
        mixed = _unsigned(f"{acc} + {lane(v)} * ({TUPLE_HASH_PRIME_2})::HUGEINT")
        rotated = f"(({mixed} * 2147483648) % {_M} + {mixed} // 8589934592)"
        return _signed(_unsigned(f"{_signed(rotated)} * ({TUPLE_HASH_PRIME_1})::HUGEINT"))

    return f"""
{out}_h1 AS (SELECT *, {step(f'({TUPLE_HASH_SEED})::HUGEINT', x)} AS _acc1 FROM {src}),
{out}_h2 AS (SELECT *, {step('_acc1', y)} AS _acc2 FROM {out}_h1),
{out}_h3 AS (SELECT *, {_signed(_unsigned(f'_acc2 + {TUPLE_HASH_PAIR_ADDEND}'))} AS _h FROM {out}_h2),
{out} AS (
    SELECT * EXCLUDE (_acc1, _acc2, _h),
           abs((CASE WHEN _h = -1 THEN {TUPLE_HASH_MINUS_ONE} ELSE _h END) % {buckets})::INTEGER
               AS bucket
    FROM {out}_h3
)"""


def cells(lat: str = "lat", lng: str = "lng", grid: float = 0.02) -> str:
    return (f"trunc({lat}::DOUBLE / {grid})::BIGINT AS cell_x, "
            f"trunc({lng}::DOUBLE / {grid})::BIGINT AS cell_y")


FEED_BUCKETED_CTE = (FEED_EVENTS_CTE + f""",
feed_cells AS (SELECT *, {cells()} FROM feed_events),""" + bucket_ctes("feed_cells", "feed_b"))


def window_start(ts: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch_us({ts}) / {seconds * 1_000_000})::BIGINT * {seconds})"


def decisions_ctes(events: str, window_seconds: int, group: str, model_id: int,
                   load: str = "sum(severity)", k: int = 2) -> str:
    """CTEs ending in ``decisions``: per window, group and street, scored and with detours."""
    return f"""
totals AS (
    SELECT {window_start('ts', window_seconds)} AS window_start, {group}, street,
           {load} AS load, min(ts) AS first_seen
    FROM {events} GROUP BY ALL
),
model AS (SELECT * FROM congestion_models WHERE model_id = {model_id}),
scored AS (
    SELECT t.*, CASE WHEN m.scaler_mean IS NULL THEN t.load
                     ELSE (t.load - m.scaler_mean) / m.scaler_scale END AS load_z,
           m.cluster, m.centroid, m.level AS stored_level
    FROM totals t, model m
),
nearest AS (
    SELECT * FROM scored
    QUALIFY row_number() OVER (PARTITION BY window_start, {group}, street
                               ORDER BY abs(load_z - centroid), cluster) = 1
),
ranked AS (
    SELECT *, coalesce(stored_level, 'UNKNOWN') AS level,
           row_number() OVER (PARTITION BY window_start, {group}
                              ORDER BY load, first_seen, street) AS rn
    FROM nearest
),
decisions AS (
    SELECT r.window_start, r.window_start + INTERVAL {window_seconds} SECOND AS window_end,
           {', '.join('r.' + g.strip() for g in group.split(','))}, r.street, r.load, r.load_z,
           r.level,
           CASE WHEN r.level = 'HIGH' THEN coalesce((
               SELECT list(o.street ORDER BY o.rn) FROM ranked o
               WHERE o.window_start = r.window_start
                 AND {' AND '.join(f'o.{g.strip()} = r.{g.strip()}' for g in group.split(','))}
                 AND o.street <> r.street AND o.rn <= {k + 1})[1:{k}], []) END AS alternatives
    FROM ranked r
)"""
