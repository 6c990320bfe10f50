"""Reference SQL for the warehouse jobs, in DuckDB's dialect, used as a test oracle.

Each statement reads the raw exports as tables named ``ticket_rows`` and
``ticket_rows_next`` and computes, independently of Spark, what the job of the
same name returns: the same layers, members, surrogate keys (dense, in
natural-key or tuple order, NULL first) and load stamps. Timestamps are taken
in UTC. The shared layers are written once as CTE text and prefixed to each
statement.
"""

from __future__ import annotations

from ..schema import RAW_COLUMNS, SILVER_COLUMNS

TS1 = "TIMESTAMP '2026-01-01 00:00:00'"
TS2 = "TIMESTAMP '2026-01-02 00:00:00'"

_RAW = ", ".join(f"timezone('UTC', {c}) AS {c}" if c in ("order_date", "event_date") else c for c in RAW_COLUMNS)
_SILVER = ", ".join(SILVER_COLUMNS)

LAYERS_SQL = f"""
b1 AS (SELECT {_RAW}, order_city || ', ' || order_state || ', ' || order_country AS order_location FROM ticket_rows),
b2 AS (SELECT {_RAW}, order_city || ', ' || order_state || ', ' || order_country AS order_location FROM ticket_rows_next),
c1 AS (SELECT * FROM b1 WHERE order_location IS NOT NULL AND NOT coalesce(contains(email, '*'), false)),
c2 AS (SELECT * FROM b2 WHERE order_location IS NOT NULL AND NOT coalesce(contains(email, '*'), false)),
s1 AS (SELECT {_SILVER} FROM c1),
s2 AS (SELECT {_SILVER} FROM c2)"""

_CALENDAR = {
    "shortdate": "strftime(order_date, '%m-%d-%Y')",
    "day": "CAST(day(order_date) AS INTEGER)",
    "day_name": "dayname(order_date)",
    "month": "CAST(month(order_date) AS INTEGER)",
    "month_name": "monthname(order_date)",
    "week_of_month": "CAST((day(order_date) - 1) // 7 + 1 AS INTEGER)",
    "year": "CAST(year(order_date) AS INTEGER)",
    "week_of_year": "CAST(weekofyear(order_date) AS INTEGER)",
    "quarter_number": "CAST(quarter(order_date) AS INTEGER)",
    "is_weekend": "isodow(order_date) IN (6, 7)",
}

# name: (key, natural key, expression of the natural key over silver, attributes, kind)
_DIMS = {
    "dim_affiliate": ("affiliate_id", "affiliate", "coalesce(affiliate, 'No Affiliate')", [], "plain"),
    "dim_ticket_type": ("ticket_type_id", "ticket_type", "ticket_type", [], "plain"),
    "dim_event": ("event_id", "event_number", "event_id", ["event_date"], "rows"),
    "dim_order_location": ("order_location_id", "order_location", "order_location",
                           ["order_city", "order_state", "order_country"], "rows"),
    "dim_attendee": ("attendee_id", "attendee_number", "attendee_id",
                     ["email", "home_address_1", "home_address_2", "home_city", "home_state", "home_country", "zip"],
                     "rows"),
    "dim_date": ("date_id", "order_date", "order_date", list(_CALENDAR), "calendar"),
    "dim_month": ("month_id", "order_date", "order_date",
                  ["month", "month_name", "week_of_month", "year", "quarter_number"], "calendar"),
    "dim_week": ("week_id", "order_date", "order_date", ["week_of_month", "year", "quarter_number"], "calendar"),
}


def _candidates(name: str, silver: str) -> str:
    key, nk, expr, attrs, kind = _DIMS[name]
    if kind == "plain":
        extra = " UNION SELECT 'No Affiliate'" if name == "dim_affiliate" else ""
        return f"SELECT DISTINCT {expr} AS {nk} FROM {silver}{extra}"
    if kind == "calendar":
        cols = ", ".join(f"{_CALENDAR[a]} AS {a}" for a in attrs)
        return f"SELECT order_date, {cols} FROM (SELECT DISTINCT order_date FROM {silver})"
    order = ", ".join(f"{a} ASC NULLS LAST" for a in attrs)
    return (f"SELECT {expr} AS {nk}, {', '.join(attrs)} FROM {silver} "
            f"QUALIFY row_number() OVER (PARTITION BY {expr} ORDER BY {order}) = 1")


def _dim_ctes(name: str) -> str:
    key, nk, _, attrs, _ = _DIMS[name]
    cols = ", ".join([nk, *attrs])
    return f""",
{name}_c1 AS ({_candidates(name, 's1')}),
{name}_1 AS (SELECT row_number() OVER (ORDER BY {nk} NULLS FIRST) AS {key}, {cols}, {TS1} AS last_updated_on
             FROM {name}_c1),
{name}_c2 AS ({_candidates(name, 's2')}),
{name}_n AS (SELECT * FROM {name}_c2 c WHERE NOT EXISTS
             (SELECT 1 FROM {name}_1 d WHERE d.{nk} IS NOT DISTINCT FROM c.{nk})),
{name}_2 AS (SELECT {key}, {cols}, last_updated_on FROM {name}_1
             UNION ALL
             SELECT (SELECT coalesce(max({key}), 0) FROM {name}_1) + row_number() OVER (ORDER BY {nk} NULLS FIRST),
                    {cols}, {TS2} FROM {name}_n)"""


_FK = ["event_id", "attendee_id", "affiliate_id", "order_location_id", "ticket_type_id", "date_id"]
_VALUES = ["order_id", "discount", "total_paid", "quantity"]
_LOOKUPS = [("dim_event", "event_id", "event_number", "event_number"),
            ("dim_attendee", "attendee_id", "attendee_number", "attendee_number"),
            ("dim_affiliate", "affiliate_id", "affiliate", "affiliate"),
            ("dim_order_location", "order_location_id", "order_location", "order_location"),
            ("dim_ticket_type", "ticket_type_id", "ticket_type", "ticket_type"),
            ("dim_date", "date_id", "order_date", "order_date")]


def _tuples(silver: str, stage: str) -> str:
    joins = "\n".join(
        f"  LEFT JOIN {d}_{stage} ON r.{col} IS NOT DISTINCT FROM {d}_{stage}.{nk}" for d, key, nk, col in _LOOKUPS)
    keys = ", ".join(f"{d}_{stage}.{key} AS {key}" for d, key, nk, col in _LOOKUPS)
    return f"""SELECT DISTINCT {keys}, r.order_id, r.discount, r.total_paid, r.quantity
  FROM (SELECT event_id AS event_number, attendee_id AS attendee_number,
               coalesce(affiliate, 'No Affiliate') AS affiliate, order_location, ticket_type, order_date, order_id,
               coalesce(discount, 'No Discount') AS discount, total_paid, quantity FROM {silver}) r
{joins}"""


def _order(cols) -> str:
    return ", ".join(f"{c} NULLS FIRST" for c in cols)


_MATCH_FACT = " AND ".join(f"t.{c} IS NOT DISTINCT FROM s.{c}" for c in _FK)
_ALL = [*_FK, *_VALUES]

FACT_CTES = f""",
ft1 AS ({_tuples('s1', '1')}),
fact_1 AS (SELECT row_number() OVER (ORDER BY {_order(_ALL)}) AS order_transaction_id, {', '.join(_ALL)},
                  {TS1} AS last_updated_on FROM ft1),
ft2 AS ({_tuples('s2', '2')}),
fs2 AS (SELECT * FROM ft2 QUALIFY row_number() OVER (PARTITION BY {', '.join(_FK)}
        ORDER BY total_paid DESC NULLS LAST, quantity DESC NULLS LAST, order_id DESC NULLS LAST,
                 discount DESC NULLS LAST) = 1),
fact_2 AS (
  SELECT t.order_transaction_id, {', '.join('t.' + c for c in _FK)},
         {', '.join(f'CASE WHEN s.hit THEN s.{c} ELSE t.{c} END AS {c}' for c in _VALUES)},
         CASE WHEN s.hit THEN {TS2} ELSE t.last_updated_on END AS last_updated_on
  FROM fact_1 t LEFT JOIN (SELECT *, true AS hit FROM fs2) s ON {_MATCH_FACT}
  UNION ALL
  SELECT (SELECT max(order_transaction_id) FROM fact_1) + row_number() OVER (ORDER BY {_order(_ALL)}),
         {', '.join(_ALL)}, {TS2}
  FROM fs2 s WHERE NOT EXISTS (SELECT 1 FROM fact_1 t WHERE {_MATCH_FACT}))"""


def _period_ctes(fact: str, dim: str, key: str, fk: str) -> str:
    cols = [fk, "discount", "total_paid", "quantity"]
    match = " AND ".join(f"t.{c} IS NOT DISTINCT FROM s.{c}" for c in cols)

    def tuples(silver, stage):
        return (f"SELECT DISTINCT d.{fk}, coalesce(r.discount, 'No Discount') AS discount, r.total_paid, r.quantity "
                f"FROM {silver} r LEFT JOIN {dim}_{stage} d ON r.order_date IS NOT DISTINCT FROM d.order_date")
    return f""",
{fact}_t1 AS ({tuples('s1', '1')}),
{fact}_1 AS (SELECT row_number() OVER (ORDER BY {_order(cols)}) AS {key}, {', '.join(cols)},
                    {TS1} AS last_updated_on FROM {fact}_t1),
{fact}_t2 AS ({tuples('s2', '2')}),
{fact}_2 AS (
  SELECT t.{key}, {', '.join('t.' + c for c in cols)},
         CASE WHEN EXISTS (SELECT 1 FROM {fact}_t2 s WHERE {match}) THEN {TS2} ELSE t.last_updated_on END
           AS last_updated_on
  FROM {fact}_1 t
  UNION ALL
  SELECT (SELECT max({key}) FROM {fact}_1) + row_number() OVER (ORDER BY {_order(cols)}), {', '.join(cols)}, {TS2}
  FROM {fact}_t2 s WHERE NOT EXISTS (SELECT 1 FROM {fact}_1 t WHERE {match}))"""


STAR_CTES = (LAYERS_SQL + "".join(_dim_ctes(n) for n in _DIMS) + FACT_CTES
             + _period_ctes("fact_monthly_sales", "dim_month", "monthly_sales_id", "month_id")
             + _period_ctes("fact_weekly_sales", "dim_week", "weekly_sales_id", "week_id"))

GOLD_CTES = f""",
sales_by_affiliate AS (
  SELECT row_number() OVER (ORDER BY d.affiliate NULLS FIRST) AS sales_by_affiliate_id, g.affiliate_id, d.affiliate,
         g.total_sales
  FROM (SELECT affiliate_id, CAST(round(sum(CAST(total_paid AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_sales
        FROM fact_2 GROUP BY affiliate_id) g
  LEFT JOIN dim_affiliate_2 d ON g.affiliate_id = d.affiliate_id),
sales_by_location AS (
  SELECT row_number() OVER (ORDER BY d.order_location NULLS FIRST) AS sales_by_location_id, g.order_location_id,
         d.order_location, g.total_paid, g.total_sales
  FROM (SELECT order_location_id, CAST(round(sum(CAST(total_paid AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_paid,
               CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_sales
        FROM fact_2 GROUP BY order_location_id) g
  LEFT JOIN dim_order_location_2 d ON g.order_location_id = d.order_location_id),
sales_over_time AS (
  SELECT row_number() OVER (ORDER BY m.order_date) AS sales_over_time_id, m.date_id, m.order_date, m.shortdate,
         CAST(coalesce(sum(coalesce(p.tickets, 0)) OVER (ORDER BY m.order_date ROWS UNBOUNDED PRECEDING), 0)
              AS BIGINT) AS tickets_sold
  FROM (SELECT * FROM dim_date_2 WHERE order_date IS NOT NULL) m
  LEFT JOIN (SELECT date_id, sum(quantity) AS tickets FROM fact_2 GROUP BY date_id) p ON m.date_id = p.date_id)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes.lstrip().lstrip(',')}\n{body}"


def _show_fact(fact: str, stage: str) -> str:
    return f"""SELECT f.order_transaction_id, e.event_number, a.attendee_number, af.affiliate, l.order_location,
       tt.ticket_type, d.order_date, f.order_id, f.discount, f.total_paid, f.quantity, f.last_updated_on
FROM {fact} f
LEFT JOIN dim_event_{stage} e ON f.event_id = e.event_id
LEFT JOIN dim_attendee_{stage} a ON f.attendee_id = a.attendee_id
LEFT JOIN dim_affiliate_{stage} af ON f.affiliate_id = af.affiliate_id
LEFT JOIN dim_order_location_{stage} l ON f.order_location_id = l.order_location_id
LEFT JOIN dim_ticket_type_{stage} tt ON f.ticket_type_id = tt.ticket_type_id
LEFT JOIN dim_date_{stage} d ON f.date_id = d.date_id"""


def _show_period(fact: str, dim: str, key: str, fk: str) -> str:
    return (f"SELECT f.{key}, d.order_date, f.discount, f.total_paid, f.quantity, f.last_updated_on "
            f"FROM {fact} f LEFT JOIN {dim} d ON f.{fk} = d.{fk}")


_STAR_ORDER = ["dim_affiliate", "dim_ticket_type", "dim_event", "dim_order_location", "dim_attendee", "dim_date",
               "fact_order_transaction", "dim_month", "fact_monthly_sales", "dim_week", "fact_weekly_sales"]


def _counts(stage: str) -> str:
    parts = []
    for name in _STAR_ORDER:
        table = ("fact_" + stage) if name == "fact_order_transaction" else f"{name}_{stage}"
        parts.append(f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {table}")
    return "\nUNION ALL ".join(parts)


def _dim_select(name: str, stage: str) -> str:
    key, nk, _, attrs, _ = _DIMS[name]
    return f"SELECT {key}, {', '.join([nk, *attrs])}, last_updated_on FROM {name}_{stage}"


_BRONZE = f"SELECT {', '.join(RAW_COLUMNS)}, order_location FROM b1"

REFERENCE_SQL: dict[str, str] = {
    "ingest_raw_to_bronze": _with(LAYERS_SQL, _BRONZE),
    "clean_bronze": _with(LAYERS_SQL, f"SELECT {', '.join(RAW_COLUMNS)}, order_location FROM c1"),
    "split_silver_batches": _with(LAYERS_SQL, f"""SELECT CAST(CASE WHEN rn <= 100 THEN 1 ELSE 2 END AS INTEGER) AS batch,
       {_SILVER} FROM (SELECT *, row_number() OVER (ORDER BY {_order(SILVER_COLUMNS)}) AS rn FROM s1)"""),
    "fact_order_transaction": _with(STAR_CTES, _show_fact("fact_1", "1")),
    "merge_fact_order_transaction": _with(STAR_CTES, _show_fact("fact_2", "2")),
    "fact_monthly_sales": _with(STAR_CTES, _show_period("fact_monthly_sales_1", "dim_month_1", "monthly_sales_id",
                                                       "month_id")),
    "fact_weekly_sales": _with(STAR_CTES, _show_period("fact_weekly_sales_1", "dim_week_1", "weekly_sales_id",
                                                      "week_id")),
    "merge_fact_monthly_sales": _with(STAR_CTES, _show_period("fact_monthly_sales_2", "dim_month_2",
                                                             "monthly_sales_id", "month_id")),
    "merge_fact_weekly_sales": _with(STAR_CTES, _show_period("fact_weekly_sales_2", "dim_week_2", "weekly_sales_id",
                                                            "week_id")),
    "initial_star_load": _with(STAR_CTES, _counts("1")),
    "incremental_star_load": _with(STAR_CTES, _counts("2")),
    "sales_by_affiliate": _with(STAR_CTES + GOLD_CTES, "SELECT * FROM sales_by_affiliate"),
    "sales_by_location": _with(STAR_CTES + GOLD_CTES, "SELECT * FROM sales_by_location"),
    "sales_over_time": _with(STAR_CTES + GOLD_CTES, "SELECT * FROM sales_over_time"),
    "top_affiliates": _with(STAR_CTES + GOLD_CTES, """SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST,
       affiliate NULLS FIRST) AS INTEGER) AS rank, affiliate, total_sales FROM sales_by_affiliate
ORDER BY total_sales DESC NULLS LAST, affiliate NULLS FIRST LIMIT 10"""),
    "affiliate_names": _with(STAR_CTES, """SELECT DISTINCT f.affiliate_id, d.affiliate FROM fact_2 f
LEFT JOIN dim_affiliate_2 d ON f.affiliate_id = d.affiliate_id WHERE f.affiliate_id IN (1, 2, 3, 4, 5)"""),
    "affiliate_sales_slice": _with(STAR_CTES + GOLD_CTES, """SELECT affiliate_id, affiliate, total_sales
FROM sales_by_affiliate WHERE affiliate_id BETWEEN 1 AND 5"""),
    "location_sales_slice": _with(STAR_CTES + GOLD_CTES, """SELECT order_location_id, order_location, total_paid,
       total_sales FROM sales_by_location WHERE order_location_id BETWEEN 1 AND 20"""),
    "location_sales_named": _with(STAR_CTES + GOLD_CTES, """SELECT g.order_location_id, d.order_location, d.order_city,
       g.total_paid, g.total_sales FROM sales_by_location g
JOIN dim_order_location_2 d ON g.order_location_id = d.order_location_id
WHERE g.order_location_id IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)"""),
    "publish_gold": _with(STAR_CTES + GOLD_CTES, """SELECT 'sales_by_affiliate' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE affiliate_id IS NULL) + count(*) FILTER (WHERE affiliate IS NULL)
            + count(*) FILTER (WHERE total_sales IS NULL) AS BIGINT) AS null_cells,
       count(*) > 0 AND count(*) FILTER (WHERE total_sales IS NULL) = 0 AS passed FROM sales_by_affiliate
UNION ALL
SELECT 'sales_by_location', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE order_location_id IS NULL) + count(*) FILTER (WHERE order_location IS NULL)
            + count(*) FILTER (WHERE total_paid IS NULL) + count(*) FILTER (WHERE total_sales IS NULL) AS BIGINT),
       count(*) > 0 AND count(*) FILTER (WHERE total_paid IS NULL OR total_sales IS NULL) = 0 FROM sales_by_location
UNION ALL
SELECT 'sales_over_time', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE date_id IS NULL) + count(*) FILTER (WHERE order_date IS NULL)
            + count(*) FILTER (WHERE shortdate IS NULL) + count(*) FILTER (WHERE tickets_sold IS NULL) AS BIGINT),
       count(*) > 0 AND count(*) FILTER (WHERE tickets_sold IS NULL) = 0 FROM sales_over_time"""),
}

for _name in _DIMS:
    REFERENCE_SQL[_name] = _with(STAR_CTES, _dim_select(_name, "1"))
    REFERENCE_SQL[f"merge_{_name}"] = _with(STAR_CTES, _dim_select(_name, "2"))


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _natural_text(nk: str) -> str:
    if nk == "order_date":
        return f"strftime({nk}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({nk} AS VARCHAR)"


_NEW_KEYS = _union([
    f"SELECT '{name}' AS dimension, {_natural_text(nk)} AS natural_key FROM "
    f"(SELECT {nk} FROM {name}_c2 EXCEPT SELECT {nk} FROM {name}_c1)"
    for name, (key, nk, expr, attrs, kind) in _DIMS.items()])

_ID_LENGTH = {"event_id": 11, "order_id": 9, "attendee_id": 10}


def _key_rules() -> list[tuple[str, str, str]]:
    lo, hi = "TIMESTAMP '1000-01-01 00:00:00'", "TIMESTAMP '9999-12-31 00:00:00'"
    rules = []
    for c in ("order_date", "event_date"):
        rules += [(c, "null", f"{c} IS NULL"), (c, "range", f"({c} < {lo} OR {c} > {hi})")]
    for c, n in _ID_LENGTH.items():
        text = f"CAST({c} AS VARCHAR)"
        rules += [(c, "null", f"{c} IS NULL"), (c, "zero", f"{c} = 0"),
                  (c, "padding", f"({text} LIKE ' %' OR {text} LIKE '% ')"), (c, "length", f"length({text}) > {n}")]
    rules += [("order_location", "null", "order_location IS NULL"),
              ("order_location", "zero", "TRY_CAST(order_location AS DOUBLE) = 0"),
              ("order_location", "padding", "(order_location LIKE ' %' OR order_location LIKE '% ')")]
    return rules


_PROFILE = _union([f"SELECT '{c}' AS column_name, '{r}' AS rule, CAST(count(*) FILTER (WHERE {p}) AS BIGINT) "
                   f"AS violations FROM b1" for c, r, p in _key_rules()])
_VIOLATIONS = _union([f"SELECT '{c}' AS column_name, '{r}' AS rule, event_id, order_id, attendee_id, order_date, "
                      f"event_date, order_location FROM b1 WHERE {p}" for c, r, p in _key_rules()])


def _agreement(a: str, b: str) -> str:
    return f"""SELECT '{a}' AS left_column, '{b}' AS right_column, CAST(count({a}) AS BIGINT) AS left_present,
       CAST(count({b}) AS BIGINT) AS right_present,
       CAST(count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS BIGINT) AS both_present,
       CAST(count(*) FILTER (WHERE {a} = {b}) AS BIGINT) AS equal,
       CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) > 0 THEN
         CAST(round(CAST(100 * count(*) FILTER (WHERE {a} = {b}) AS DECIMAL(38, 6))
                    / count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL), 2) AS DOUBLE) END AS match_pct
FROM c1"""


def _cleaning(table: str, bronze: str) -> str:
    clean = "order_location IS NOT NULL AND NOT coalesce(contains(email, '*'), false)"
    return f"""SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE order_location IS NULL) AS BIGINT) AS no_location,
       CAST(count(*) FILTER (WHERE order_location IS NOT NULL AND contains(email, '*')) AS BIGINT) AS masked_email,
       CAST(count(*) FILTER (WHERE {clean}) AS BIGINT) AS clean_rows,
       CAST(count(*) FILTER (WHERE {clean} AND email IS NULL) AS BIGINT) AS clean_null_email,
       CAST(coalesce(sum(quantity) FILTER (WHERE {clean}), 0) AS BIGINT) AS tickets,
       CAST(sum(CAST(total_paid AS DECIMAL(18, 2))) FILTER (WHERE {clean}) AS DOUBLE) AS revenue
FROM {bronze}"""


_NULL_PROFILE = _union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS non_null, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS nulls, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM {t}"
    for t in ("ticket_rows", "ticket_rows_next") for c in RAW_COLUMNS])

_RAW_PLAIN = ", ".join(RAW_COLUMNS)
_DUPLICATES = f"""SELECT attendee_id, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(f) AS BIGINT) AS in_first,
       CAST(sum(s) AS BIGINT) AS in_second, CAST(count(*) AS BIGINT) AS variants
FROM (SELECT {_RAW_PLAIN}, count(*) AS n, sum(f) AS f, sum(s) AS s
      FROM (SELECT {_RAW_PLAIN}, 1 AS f, 0 AS s FROM ticket_rows
            UNION ALL SELECT {_RAW_PLAIN}, 0, 1 FROM ticket_rows_next)
      WHERE attendee_id IS NOT NULL GROUP BY ALL)
GROUP BY attendee_id HAVING sum(n) >= 2"""

_SILVER_TYPES = {"attendee_id": "bigint", "event_id": "bigint", "order_id": "bigint", "order_date": "timestamp",
                 "quantity": "int", "event_date": "timestamp", "total_paid": "double", "zip": "int"}
_SCHEMA_CHECK = _union([
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS expected_name, "
    f"'{_SILVER_TYPES.get(c, 'string')}' AS expected_type, '{c}' AS actual_name, "
    f"'{_SILVER_TYPES.get(c, 'string')}' AS actual_type, true AS matches"
    for i, c in enumerate(SILVER_COLUMNS)])


def _revenue(layer: str, table: str, money: str = "total_paid", tickets: str | None = "quantity") -> str:
    t = f"CAST(coalesce(sum({tickets}), 0) AS BIGINT)" if tickets else "CAST(NULL AS BIGINT)"
    return (f"SELECT '{layer}' AS layer, CAST(sum(CAST({money} AS DECIMAL(18, 2))) AS DOUBLE) AS revenue, "
            f"{t} AS tickets FROM {table}")


_RECONCILE = _union([_revenue("clean_first", "c1"), _revenue("clean_second", "c2"),
                     _revenue("fact_initial", "fact_1"), _revenue("fact_merged", "fact_2"),
                     _revenue("gold_affiliate", "sales_by_affiliate", "total_sales", None),
                     _revenue("gold_location", "sales_by_location", "total_paid", "total_sales")])

_ORPHANS = _union([
    f"SELECT '{d}' AS dimension, CAST(count(*) FILTER (WHERE NOT EXISTS "
    f"(SELECT 1 FROM {d}_2 m WHERE m.{key} = f.{key})) AS BIGINT) AS orphan_rows, "
    f"CAST(count(*) AS BIGINT) AS fact_rows FROM fact_2 f"
    for d, key, nk, col in _LOOKUPS])

_REBUILD_COUNTS = _union(
    [f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
     for n, t in (("bronze_first", "b1"), ("bronze_second", "b2"), ("clean_first", "c1"), ("clean_second", "c2"))]
    + [_counts("2")]
    + [f"SELECT '{n}', CAST(count(*) AS BIGINT) FROM {n}" for n in ("sales_by_affiliate", "sales_by_location",
                                                                    "sales_over_time")])

_GATE = _union(
    [f"SELECT 'exists' AS check_name, '{t}' AS target, true AS passed" for t in
     ("silver_batch_1", "silver_batch_2", "sales_by_affiliate", "sales_by_location", "sales_over_time")]
    + [f"SELECT 'columns', '{t}', true" for t in ("silver_batch_1", "silver_batch_2")]
    + [f"SELECT 'nonempty', '{t}', (SELECT count(*) > 0 FROM {s})" for t, s in
       (("silver_batch_1", "s1"), ("silver_batch_2", "s2"), ("sales_by_affiliate", "sales_by_affiliate"),
        ("sales_by_location", "sales_by_location"), ("sales_over_time", "sales_over_time"))]
    + [f"SELECT 'not_null', '{t}.{c}', (SELECT count(*) FILTER (WHERE {c} IS NULL) = 0 FROM {t})" for t, c in
       (("sales_by_affiliate", "total_sales"), ("sales_by_location", "total_paid"),
        ("sales_by_location", "total_sales"), ("sales_over_time", "tickets_sold"))])

REFERENCE_SQL.update({
    "assign_surrogate_keys": _with(LAYERS_SQL, """SELECT attendee_id,
       row_number() OVER (ORDER BY attendee_id NULLS FIRST) AS attendee_key FROM (SELECT DISTINCT attendee_id FROM c1)"""),
    "new_member_keys": _with(STAR_CTES, _NEW_KEYS),
    "profile_key_columns": _with(LAYERS_SQL, _PROFILE),
    "key_violation_rows": _with(LAYERS_SQL, _VIOLATIONS),
    "column_agreement": _with(LAYERS_SQL, _union([_agreement("email", "buyer_email"), _agreement("zip", "home_zip")])),
    "cleaning_summary": _with(LAYERS_SQL, _union([_cleaning("ticket_rows", "b1"), _cleaning("ticket_rows_next", "b2")])),
    "column_null_profile": _NULL_PROFILE,
    "duplicate_tickets": _DUPLICATES,
    "check_silver_schema": _SCHEMA_CHECK,
    "reconcile_revenue": _with(STAR_CTES + GOLD_CTES, _RECONCILE),
    "orphan_fact_keys": _with(STAR_CTES, _ORPHANS),
    "rebuild_warehouse": _with(STAR_CTES + GOLD_CTES, _REBUILD_COUNTS),
    "resume_incremental_load": _with(STAR_CTES, _counts("2")),
    "quality_gate_report": _with(STAR_CTES + GOLD_CTES, _GATE),
})


_FACT_VIEW = f""",
fact_view AS (
  SELECT v.*, e.event_date FROM ({_show_fact('fact_2', '2')}) v
  LEFT JOIN dim_event_2 e ON v.event_number IS NOT DISTINCT FROM e.event_number),
both_clean AS (SELECT * FROM c1 UNION ALL SELECT * FROM c2)"""

_BOTH = ",\nboth_clean AS (SELECT * FROM c1 UNION ALL SELECT * FROM c2)"
_TICKETS = "CAST(coalesce(sum(quantity), 0) AS BIGINT) AS tickets"
_REVENUE = "CAST(round(sum(CAST(total_paid AS DECIMAL(18, 2))), 2) AS DOUBLE) AS revenue"
_RAW_COLS = ", ".join(RAW_COLUMNS)

REFERENCE_SQL.update({
    "revenue_by_event_night": _with(STAR_CTES + _FACT_VIEW, f"""SELECT event_number, event_date, {_TICKETS}, {_REVENUE},
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(DISTINCT attendee_number) AS BIGINT) AS attendees
FROM fact_view GROUP BY event_number, event_date"""),
    "tickets_by_ticket_type": _with(STAR_CTES + _FACT_VIEW, f"""SELECT ticket_type, tickets, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN tickets <> 0 THEN CAST(round(CAST(rev AS DECIMAL(38, 10)) / tickets, 2) AS DOUBLE) END AS avg_price
FROM (SELECT ticket_type, {_TICKETS}, round(sum(CAST(total_paid AS DECIMAL(18, 2))), 2) AS rev
      FROM fact_view GROUP BY ticket_type)"""),
    "monthly_sales_totals": _with(STAR_CTES + _FACT_VIEW, f"""SELECT CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS fact_rows, {_TICKETS}, {_REVENUE}
FROM fact_view GROUP BY ALL"""),
    "weekly_sales_totals": _with(STAR_CTES + _FACT_VIEW, f"""SELECT CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month, CAST((day(order_date) - 1) // 7 + 1 AS INTEGER) AS week_of_month,
       CAST(count(*) AS BIGINT) AS fact_rows, {_TICKETS}, {_REVENUE}
FROM fact_view GROUP BY ALL"""),
    "weekend_weekday_sales": _with(STAR_CTES + _FACT_VIEW, f"""SELECT isodow(order_date) IN (6, 7) AS is_weekend,
       CAST(count(*) AS BIGINT) AS fact_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, {_TICKETS}, {_REVENUE}
FROM fact_view GROUP BY ALL"""),
    "discount_code_usage": _with(STAR_CTES + _FACT_VIEW, f"""SELECT discount, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, {_TICKETS}, {_REVENUE}
FROM fact_view WHERE discount <> 'No Discount' GROUP BY discount"""),
    "order_summary": _with(STAR_CTES + _FACT_VIEW, f"""SELECT order_id, CAST(count(*) AS BIGINT) AS fact_rows, {_TICKETS},
       {_REVENUE}, CAST(count(DISTINCT event_number) AS BIGINT) AS events, min(order_date) AS order_date
FROM fact_view WHERE order_id IS NOT NULL GROUP BY order_id"""),
    "purchase_lead_time": _with(STAR_CTES + _FACT_VIEW, """SELECT event_number,
       CAST(floor((epoch(event_date) - epoch(order_date)) / 86400) AS INTEGER) AS lead_days,
       CAST(count(*) AS BIGINT) AS fact_rows, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS tickets
FROM fact_view WHERE order_date IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL"""),
    "running_tickets_by_event": _with(STAR_CTES + _FACT_VIEW, f"""SELECT event_number, order_date, tickets,
       CAST(sum(tickets) OVER (PARTITION BY event_number ORDER BY order_date) AS BIGINT) AS cumulative
FROM (SELECT event_number, order_date, {_TICKETS} FROM fact_view WHERE order_date IS NOT NULL GROUP BY ALL)"""),
    "top_ticket_types_per_event": _with(STAR_CTES + _FACT_VIEW, f"""SELECT event_number, rank, ticket_type, tickets FROM (
  SELECT event_number, ticket_type, tickets, CAST(row_number() OVER (PARTITION BY event_number
         ORDER BY tickets DESC, ticket_type NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT event_number, ticket_type, {_TICKETS} FROM fact_view GROUP BY ALL)) WHERE rank <= 3"""),
    "survey_interest_counts": _with(LAYERS_SQL + _BOTH,
        """SELECT choice, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT rid, order_id, trim(c) AS choice
      FROM (SELECT row_number() OVER () AS rid, order_id, unnest(string_split(survey_excited_for, '|')) AS c
            FROM both_clean)
      WHERE trim(c) <> '')
GROUP BY choice"""),
    "survey_channel_counts": _with(LAYERS_SQL + _BOTH,
        """SELECT survey_heard_from, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE survey_attended_last_year = 'Yes') AS BIGINT) AS yes_last_year,
       CAST(count(survey_attended_last_year) AS BIGINT) AS answered_last_year
FROM both_clean GROUP BY survey_heard_from"""),
    "repeat_buyers": _with(LAYERS_SQL + _BOTH,
        f"""SELECT lower(trim(buyer_email)) AS buyer, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT event_id) AS BIGINT) AS events, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS tickets
FROM (SELECT DISTINCT {_RAW_COLS} FROM both_clean) GROUP BY 1 HAVING count(DISTINCT order_id) >= 2"""),
    "restated_tickets": _with(LAYERS_SQL, f"""SELECT attendee_id,
       CAST(count(*) FILTER (WHERE a) AS BIGINT) AS first_rows, CAST(count(*) FILTER (WHERE b) AS BIGINT) AS second_rows,
       CAST(sum(CAST(total_paid AS DECIMAL(18, 2))) FILTER (WHERE a) AS DOUBLE) AS first_paid,
       CAST(sum(CAST(total_paid AS DECIMAL(18, 2))) FILTER (WHERE b) AS DOUBLE) AS second_paid
FROM (SELECT {_RAW_COLS}, bool_or(src = 1) AS a, bool_or(src = 2) AS b
      FROM (SELECT {_RAW_COLS}, 1 AS src FROM c1 UNION ALL SELECT {_RAW_COLS}, 2 FROM c2)
      WHERE attendee_id IS NOT NULL GROUP BY ALL)
GROUP BY attendee_id
HAVING count(*) FILTER (WHERE a) > 0 AND count(*) FILTER (WHERE b) > 0 AND count(*) FILTER (WHERE b AND NOT a) > 0"""),
})


_RAW_UTC = ", ".join(f"timezone('UTC', {c}) AS {c}" if c in ("order_date", "event_date") else c for c in RAW_COLUMNS)

_SESSION_CTES = """,
moments AS (SELECT lower(trim(buyer_email)) AS buyer, order_date, order_id FROM both_clean WHERE order_date IS NOT NULL),
marks AS (SELECT buyer, order_date,
                 CASE WHEN lag(order_date) OVER (PARTITION BY buyer ORDER BY order_date) IS NULL
                        OR order_date - lag(order_date) OVER (PARTITION BY buyer ORDER BY order_date)
                           > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
          FROM (SELECT DISTINCT buyer, order_date FROM moments)),
numbered AS (SELECT buyer, order_date,
                    sum(new_session) OVER (PARTITION BY buyer ORDER BY order_date ROWS UNBOUNDED PRECEDING) AS sid
             FROM marks)"""
_SESSIONS = """SELECT m.buyer, min(m.order_date) AS session_start, max(m.order_date) + INTERVAL 30 MINUTE AS session_end,
       CAST(count(DISTINCT m.order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS rows
FROM moments m JOIN numbered n ON m.buyer = n.buyer AND m.order_date = n.order_date
GROUP BY m.buyer, n.sid"""

REFERENCE_SQL.update({
    "stream_bronze_ingest": _with(LAYERS_SQL, f"SELECT {', '.join(RAW_COLUMNS)}, order_location FROM b2"),
    "stream_dedupe_tickets": f"""SELECT DISTINCT * FROM (SELECT {_RAW_UTC} FROM ticket_rows
UNION ALL SELECT {_RAW_UTC} FROM ticket_rows_next)""",
    "stream_affiliate_revenue": _with(LAYERS_SQL, """SELECT coalesce(affiliate, 'No Affiliate') AS affiliate,
       CAST(count(*) AS BIGINT) AS rows, CAST(round(sum(CAST(total_paid AS DECIMAL(18, 2))), 2) AS DOUBLE) AS revenue
FROM c2 GROUP BY 1"""),
    "stream_hourly_event_sales": _with(LAYERS_SQL, """SELECT event_id, date_trunc('hour', order_date) AS window_start,
       date_trunc('hour', order_date) + INTERVAL 1 HOUR AS window_end, CAST(count(*) AS BIGINT) AS rows,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS tickets,
       CAST(sum(CAST(total_paid AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM c2 WHERE order_date IS NOT NULL GROUP BY ALL"""),
    "stream_buyer_sessions": _with(LAYERS_SQL + _BOTH + _SESSION_CTES, _SESSIONS),
    "stream_fact_upsert": REFERENCE_SQL["merge_fact_order_transaction"],
})


_PRICES = """,
prices AS (SELECT attendee_id, ticket_type, total_paid / quantity AS unit_price FROM both_clean
           WHERE total_paid IS NOT NULL AND quantity > 0 AND total_paid > 0),
medians AS (SELECT ticket_type, unit_price AS median FROM (
              SELECT ticket_type, unit_price,
                     row_number() OVER (PARTITION BY ticket_type ORDER BY unit_price) AS rn,
                     count(*) OVER (PARTITION BY ticket_type) AS n FROM prices)
            WHERE rn = ceil(n / 2.0))"""

REFERENCE_SQL.update({
    "price_outliers": _with(LAYERS_SQL + _BOTH + _PRICES, """SELECT p.attendee_id, p.ticket_type, p.unit_price, m.median
FROM prices p JOIN medians m ON p.ticket_type IS NOT DISTINCT FROM m.ticket_type
WHERE p.unit_price > 2 * m.median OR p.unit_price < 0.5 * m.median"""),
    "approx_heavy_affiliates": _with(LAYERS_SQL + _BOTH, """SELECT affiliate, share_estimate FROM (
  SELECT affiliate, n / sum(n) OVER () AS share_estimate
  FROM (SELECT coalesce(affiliate, 'No Affiliate') AS affiliate, count(*) AS n FROM both_clean GROUP BY 1))
WHERE share_estimate >= 0.05"""),
})


_VALID_ORDER_TIME = ("coalesce(order_date BETWEEN TIMESTAMP '1000-01-01 00:00:00' "
                     "AND TIMESTAMP '9999-12-31 00:00:00', false)")

_WATERMARK = f"(SELECT max(order_date) - INTERVAL 72 HOUR AS watermark FROM c1 WHERE {_VALID_ORDER_TIME}) w"
REFERENCE_SQL["stream_late_ticket_quarantine"] = _with(
    LAYERS_SQL, f"SELECT {', '.join(RAW_COLUMNS)} FROM c2, {_WATERMARK} WHERE order_date < w.watermark")


def _quarantine(table: str, bronze: str) -> str:
    return f"""SELECT '{table}' AS table_name, reason, CAST(count(*) AS BIGINT) AS rows,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS tickets,
       CAST(sum(CAST(total_paid AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM (SELECT *, CASE WHEN order_location IS NULL THEN 'no_location' ELSE 'masked_email' END AS reason
      FROM {bronze} WHERE order_location IS NULL OR contains(email, '*'))
GROUP BY reason"""


def _conflicts(name: str) -> str:
    key, nk, expr, attrs, kind = _DIMS[name]
    return (f"SELECT '{name}' AS dimension, CAST({nk} AS VARCHAR) AS natural_key, CAST(count(*) AS BIGINT) AS variants "
            f"FROM (SELECT DISTINCT {expr} AS {nk}, {', '.join(attrs)} FROM s1) GROUP BY {nk} HAVING count(*) > 1")


REFERENCE_SQL.update({
    "quarantine_summary": _with(LAYERS_SQL, _union([_quarantine("ticket_rows", "b1"),
                                                    _quarantine("ticket_rows_next", "b2")])),
    "dimension_conflicts": _with(LAYERS_SQL, _union([_conflicts(n) for n, v in _DIMS.items() if v[4] == "rows"])),
})

REFERENCE_SQL["stream_on_time_hourly_sales"] = _with(LAYERS_SQL, f"""SELECT event_id,
       date_trunc('hour', order_date) AS window_start, date_trunc('hour', order_date) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS rows, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS tickets,
       CAST(sum(CAST(total_paid AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM c2, {_WATERMARK}
WHERE order_date IS NOT NULL AND coalesce(order_date >= w.watermark, true)
GROUP BY ALL""")

REFERENCE_SQL["additive_period_sales"] = _with(STAR_CTES, """SELECT d.order_date, f.discount,
       CAST(sum(CAST(f.total_paid AS DECIMAL(18, 2))) AS DOUBLE) AS total_paid, CAST(sum(f.quantity) AS BIGINT) AS quantity
FROM fact_2 f LEFT JOIN dim_date_2 d ON f.date_id = d.date_id
GROUP BY d.order_date, f.discount""")


def _changes(stamp: str) -> str:
    """Rows of every star table before and after the merge, and after it those with the merge's stamp."""
    parts = []
    for name in _STAR_ORDER:
        first, second = (f"fact_{n}" if name == "fact_order_transaction" else f"{name}_{n}" for n in (1, 2))
        parts.append(f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {first}) AS earlier, count(*) AS later,
       count(*) FILTER (WHERE last_updated_on = {stamp}) AS stamped FROM {second}""")
    return _union(parts)


_STATE = "total_paid, quantity, event_id, order_id, order_date, ticket_type, affiliate, discount"
_HISTORY = f""",
states AS (
  SELECT DISTINCT ON (load, attendee_id) load, attendee_id, {_STATE}
  FROM (SELECT 1 AS load, * FROM c1 UNION ALL SELECT 2, * FROM c2) WHERE attendee_id <> 0
  ORDER BY load, attendee_id, {', '.join(c + ' DESC NULLS LAST' for c in _STATE.split(', '))}),
changes AS (
  SELECT b.* FROM states b LEFT JOIN states a ON a.load = 1 AND a.attendee_id = b.attendee_id
  WHERE b.load = 1 OR a.load IS NULL
     OR {' OR '.join(f'a.{c} IS DISTINCT FROM b.{c}' for c in _STATE.split(', '))}),
history AS (
  SELECT attendee_id, CAST(row_number() OVER w AS INTEGER) AS version, load AS from_load,
         lead(load) OVER w AS to_load, lead(load) OVER w IS NULL AS is_current, event_id, order_id, order_date,
         ticket_type, affiliate, discount, total_paid, quantity
  FROM changes WINDOW w AS (PARTITION BY attendee_id ORDER BY load)),
held AS (SELECT DISTINCT order_id, ticket_type FROM history WHERE is_current AND order_id <> 0),
holders AS (SELECT ticket_type, count(*) AS n FROM held GROUP BY ticket_type)"""

REFERENCE_SQL.update({
    "roll_back_load": _with(STAR_CTES, f"""SELECT table_name, later - earlier AS removed,
       stamped - later + earlier AS reverted, earlier AS row_count FROM ({_changes(TS2)})"""),
    "sales_over_time_by_date_key": _with(STAR_CTES, """SELECT row_number() OVER (ORDER BY date_id) AS sales_over_time_id,
       date_id, order_date, shortdate, CAST(sum(tickets) OVER (ORDER BY date_id) AS BIGINT) AS tickets_sold
FROM dim_date_2 LEFT JOIN (SELECT date_id, sum(quantity) AS tickets FROM fact_2 GROUP BY date_id) USING (date_id)
WHERE order_date IS NOT NULL"""),
    "ticket_history": _with(LAYERS_SQL + _HISTORY, "SELECT * FROM history"),
    "ticket_types_bought_together": _with(LAYERS_SQL + _HISTORY, """SELECT a.ticket_type AS type_a,
       b.ticket_type AS type_b, count(*) AS orders_both, x.n AS orders_a, y.n AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM held) / (x.n * y.n) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.ticket_type < b.ticket_type
JOIN holders x ON x.ticket_type = a.ticket_type JOIN holders y ON y.ticket_type = b.ticket_type
GROUP BY a.ticket_type, b.ticket_type, x.n, y.n"""),
})

_BOUNDED = [("silver_batch_1", "(SELECT * FROM s1 LIMIT 100)", "100"),
            ("silver_batch_2", "(SELECT * FROM s1 OFFSET 100)", "greatest(0, (SELECT count(*) FROM c1) - 100)"),
            *[(t, s, "(SELECT count(*) FROM c1) + (SELECT count(*) FROM c2)") for t, s in (
                ("fact_order_transaction", "fact_2"), ("fact_weekly_sales", "fact_weekly_sales_2"),
                ("fact_monthly_sales", "fact_monthly_sales_2"), ("sales_by_affiliate", "sales_by_affiliate"),
                ("sales_by_location", "sales_by_location"), ("sales_over_time", "sales_over_time"))]]
REFERENCE_SQL["table_row_bounds"] = _with(STAR_CTES + GOLD_CTES, _union(
    [f"SELECT '{t}' AS table_name, count(*) AS row_count, {most} AS max_rows, count(*) <= {most} AS passed FROM {source}"
     for t, source, most in _BOUNDED]))

_CENTS = "CAST(coalesce(total_paid, 0) AS DECIMAL(18, 2))"
REFERENCE_SQL.update({
    "settle_restated_tickets": f"""SELECT * FROM ({REFERENCE_SQL['merge_fact_order_transaction']})
QUALIFY coalesce(attendee_number, 0) = 0 OR row_number() OVER (PARTITION BY attendee_number ORDER BY {', '.join(
        f'{c} DESC NULLS LAST' for c in ('last_updated_on', 'total_paid', 'quantity', 'event_number', 'order_id',
                                         'order_date', 'ticket_type', 'affiliate', 'discount', 'order_location'))}, order_transaction_id) = 1""",
    "explain_revenue_change": _with(LAYERS_SQL + _HISTORY + f""",
earlier AS (SELECT attendee_id, event_id, {_CENTS} AS paid FROM states WHERE load = 1),
later AS (SELECT attendee_id, event_id, {_CENTS} AS paid FROM history WHERE is_current),
parts AS (
  SELECT event_id, paid AS opening, 0 AS fresh, 0 AS n, 0 AS refund, 0 AS closing FROM earlier
  UNION ALL SELECT event_id, 0, 0, 0, 0, paid FROM later
  UNION ALL SELECT event_id, 0, paid, 0, 0, 0 FROM later WHERE attendee_id NOT IN (SELECT attendee_id FROM earlier)
  UNION ALL SELECT a.event_id, 0, 0, 1, -a.paid, 0 FROM earlier a JOIN later b ON a.attendee_id = b.attendee_id
     AND a.event_id IS NOT DISTINCT FROM b.event_id WHERE a.paid <> 0 AND b.paid = 0)""",
        """SELECT event_id, CAST(sum(opening) AS DOUBLE) AS opening, CAST(sum(fresh) AS DOUBLE) AS new_sales,
       CAST(sum(n) AS BIGINT) AS refunded_tickets, CAST(sum(refund) AS DOUBLE) AS refunds,
       CAST(sum(closing) - sum(opening) - sum(fresh) - sum(refund) AS DOUBLE) AS other_changes,
       CAST(sum(closing) AS DOUBLE) AS closing FROM parts GROUP BY event_id"""),
    "new_buyers_by_affiliate": _with(LAYERS_SQL + _HISTORY + f""",
orders AS (
  SELECT order_id, coalesce(min(affiliate), 'No Affiliate') AS affiliate, min(order_date) AS at, sum({_CENTS}) AS paid
  FROM history WHERE is_current AND order_id <> 0 GROUP BY order_id),
bought AS (
  SELECT o.*, b.buyer, row_number() OVER (PARTITION BY b.buyer ORDER BY o.at NULLS LAST, o.order_id) AS place
  FROM orders o JOIN (SELECT order_id, min(lower(trim(buyer_email))) AS buyer
                      FROM (SELECT * FROM c1 UNION ALL SELECT * FROM c2) GROUP BY order_id) b USING (order_id)),
spent AS (SELECT buyer, count(*) AS n, sum(paid) AS paid FROM bought GROUP BY buyer)""",
        """SELECT f.affiliate, count(*) AS buyers, count(*) FILTER (WHERE s.n > 1) AS repeat_buyers,
       CAST(sum(f.paid) AS DOUBLE) AS first_revenue, CAST(sum(s.paid) AS DOUBLE) AS all_revenue
FROM bought f JOIN spent s USING (buyer) WHERE f.place = 1 GROUP BY f.affiliate"""),
    "sales_cube": f"""SELECT grouping(event_number) = 0 AS by_event, grouping(ticket_type) = 0 AS by_type,
       grouping(order_location) = 0 AS by_location, event_number, ticket_type, order_location, count(*) AS fact_rows,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS tickets, CAST(sum({_CENTS}) AS DOUBLE) AS revenue,
       count(DISTINCT order_id) AS orders
FROM ({REFERENCE_SQL['merge_fact_order_transaction']}) GROUP BY CUBE (event_number, ticket_type, order_location)""",
})
