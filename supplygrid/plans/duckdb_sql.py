"""DuckDB SQL stating what queries return, over views named like the input tables.

Written independently of the Spark code (set-based SQL, window functions and
``QUALIFY`` where Spark uses aggregates, ``NOT EXISTS`` where Spark uses
outer joins) and used by the tests as a second opinion on the same tables.
Parameters are the report defaults: the June 2024 report month, as of its
last day, and the stock snapshot of 29 June.
"""

from __future__ import annotations

MONTH = "DATE '2024-06-01'"
AS_OF = "DATE '2024-06-30'"
STOCK_DAY = "DATE '2024-06-29'"

# Fill-report mail: the report day is tokens 4-6 of the file name less its last nine characters.
FILL_MAIL = r"""
fill_tok AS (
  SELECT attachment_id, file_name, sent_at,
         string_split_regex(regexp_replace(file_name, '^\s+|\s+$', '', 'g'), '\s+') AS toks
  FROM mail_attachments
  WHERE sent_at IS NOT NULL AND coalesce(strpos(lower(subject), 'secondary ccfot') > 0, false)
),
fill_txt AS (
  SELECT *, CASE WHEN len(toks) >= 4 THEN array_to_string(toks[4:6], ' ') END AS j FROM fill_tok
),
fill_days AS (
  SELECT attachment_id, file_name, sent_at,
         CASE WHEN regexp_full_match(d, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}')
              THEN coalesce(try_strptime(d, '%d %b %Y'), try_strptime(d, '%d %B %Y'))::DATE END AS file_day
  FROM (SELECT *, CASE WHEN length(j) > 9 THEN substr(j, 1, length(j) - 9) ELSE '' END AS d FROM fill_txt)
),
fill_chosen_all AS (
  SELECT attachment_id, file_name, file_day, sent_at FROM fill_days WHERE file_day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY sent_at DESC, attachment_id DESC) = 1
),
fill_facts_all AS (
  SELECT l.attachment_id, c.file_day AS day, upper(l.local_sales_region_4) AS town,
         upper(l.pack_size) AS basepack, l.cs AS ord_qty, l.cs_1 AS inv_qty
  FROM fill_sheet_rows l JOIN fill_chosen_all c USING (attachment_id)
)"""

# Replenishment mail chosen by sent day in [{start}, {end}], latest copy per stored name.
RPL_MAIL = r"""
rpl_att AS (
  SELECT attachment_id, sent_at, CAST(sent_at AS DATE) AS sent_day,
         strftime(CAST(sent_at AS DATE), '%Y-%m-%d') || ' ' || file_name AS stored_name
  FROM mail_attachments
  WHERE sent_at IS NOT NULL
    AND coalesce(strpos(lower(subject), 'replenishment report') > 0, false)
    AND strpos(lower(file_name), 'replenishment repot') > 0
    AND CAST(sent_at AS DATE) BETWEEN {start} AND {end}
),
rpl_chosen AS (
  SELECT * FROM rpl_att
  QUALIFY row_number() OVER (PARTITION BY stored_name ORDER BY sent_at DESC, attachment_id DESC) = 1
),
rpl_lines AS (
  SELECT r.attachment_id, r.report_date,
         CASE WHEN regexp_full_match(r.report_date, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}')
              THEN try_strptime(r.report_date, '%d %b %Y')::DATE END AS day,
         r.town AS raw_town, r.basepack AS raw_basepack,
         upper(r.town) AS town, upper(r.basepack) AS basepack,
         r.proposed_qty, r.norm_qty, r.stock_on_hand AS stock, c.sent_day
  FROM rpl_sheet_rows r JOIN rpl_chosen c USING (attachment_id)
),
rpl_facts_all AS (SELECT * FROM rpl_lines WHERE day IS NOT NULL)"""

NO_START = "DATE '1900-01-01'"
NO_END = "DATE '2999-12-31'"


def _targets(month: str = MONTH) -> str:
    return f"""
tg AS (
  SELECT upper(category) AS category, upper(town_name) AS town, upper(sku_name) AS basepack,
         allocation_cs AS tgt_cs, tgt_tp_cr AS tgt_cr
  FROM town_sku_targets WHERE target_month = {month}
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts)


# KPI definitions: measures summed and the KPI over the summed columns.
KPI_SQL = {
    "sccf": (["ord_qty", "inv_qty"], "CAST(inv_qty AS DOUBLE) / NULLIF(CAST(ord_qty AS DOUBLE), 0)"),
    "qmix": (["proposed_qty", "norm_qty"], "1 - CAST(proposed_qty AS DOUBLE) / NULLIF(CAST(norm_qty AS DOUBLE), 0)"),
    "ach": (["inv_qty"], "CAST(inv_qty AS DOUBLE) / NULLIF(CAST(tgt_cs AS DOUBLE), 0)"),
    "stock": (["stock"], None),
}


def _frames(kpi: str, facts: str, periods: str, with_period: bool, fanout: bool = False) -> str:
    """Frame rows: fact cells, target products without facts, target towns without facts."""
    measures, value = KPI_SQL[kpi]
    sums = ", ".join(f"sum({m}) AS {m}" for m in measures)
    nulls = ", ".join(f"NULL AS {m}" for m in measures)
    mcols = ", ".join(measures)
    cell_tgt = ""
    tcol = ""
    if kpi == "ach":
        cell_tgt = """
LEFT JOIN (SELECT basepack, town, sum(tgt_cs) AS tgt_cs FROM tg
           WHERE basepack IS NOT NULL AND town IS NOT NULL GROUP BY 1, 2) ct
       ON ct.basepack = r.basepack AND ct.town = r.town AND r.fact"""
        tcol = ", CAST(ct.tgt_cs AS DECIMAL(28,2)) AS tgt_cs"
    if fanout:
        cat = "LEFT JOIN (SELECT DISTINCT basepack, category FROM tg WHERE basepack IS NOT NULL AND category IS NOT NULL) cat ON cat.basepack = r.basepack"
    else:
        cat = "LEFT JOIN (SELECT basepack, min(category) AS category FROM tg WHERE basepack IS NOT NULL GROUP BY 1) cat ON cat.basepack = r.basepack"
    measure_out = ", ".join(f"CAST(r.{m} AS DECIMAL(28,2)) AS {m}" for m in measures)
    if value is not None:
        inner_value = value.replace("inv_qty", "r.inv_qty").replace("ord_qty", "r.ord_qty") \
            .replace("proposed_qty", "r.proposed_qty").replace("norm_qty", "r.norm_qty").replace("tgt_cs", "ct.tgt_cs")
        kpi_out = f", {inner_value} AS {kpi}"
    else:
        kpi_out = ""
    period_out = "r.period, " if with_period else ""
    return f"""
periods AS ({periods}),
pfacts AS (SELECT p.period, f.* FROM periods p JOIN ({facts}) f ON f.day BETWEEN p.a AND p.b),
cells AS (SELECT period, basepack, town, {sums} FROM pfacts GROUP BY period, basepack, town),
bp AS (SELECT basepack, sum(tgt_cr) AS v FROM tg WHERE basepack IS NOT NULL GROUP BY 1),
tw AS (SELECT town, sum(tgt_cr) AS v FROM tg WHERE town IS NOT NULL GROUP BY 1),
tot AS (SELECT sum(tgt_cr) AS t FROM tg),
r AS (
  SELECT period, basepack, town, {mcols}, true AS fact FROM cells
  UNION ALL
  SELECT p.period, bp.basepack, NULL, {nulls}, false FROM periods p, bp
  WHERE NOT EXISTS (SELECT 1 FROM cells c WHERE c.period = p.period AND c.basepack = bp.basepack)
  UNION ALL
  SELECT p.period, NULL, tw.town, {nulls}, false FROM periods p, tw
  WHERE NOT EXISTS (SELECT 1 FROM cells c WHERE c.period = p.period AND c.town = tw.town)
),
frame AS (
  SELECT {period_out}coalesce(r.basepack, 'unspecified') AS basepack,
         coalesce(cat.category, 'unspecified') AS category,
         coalesce(r.town, 'unspecified') AS town,
         {measure_out}{tcol}{kpi_out},
         coalesce(CAST(bp.v AS DOUBLE) / NULLIF(CAST(tot.t AS DOUBLE), 0), 0) AS bp_bc,
         coalesce(CAST(tw.v AS DOUBLE) / NULLIF(CAST(tot.t AS DOUBLE), 0), 0) AS town_bc
  FROM r CROSS JOIN tot
  LEFT JOIN bp ON bp.basepack = r.basepack
  LEFT JOIN tw ON tw.town = r.town
  {cat}{cell_tgt}
)"""


def _one_period(a: str, b: str) -> str:
    return f"SELECT 'p' AS period, {a} AS a, {b} AS b"


MONTH_PERIODS = """
SELECT '2024-06-MTD' AS period, DATE '2024-06-01' AS a, DATE '2024-06-30' AS b
UNION ALL SELECT '2024-06-TDP1', DATE '2024-06-01', DATE '2024-06-10'
UNION ALL SELECT '2024-06-TDP2', DATE '2024-06-11', DATE '2024-06-20'
UNION ALL SELECT '2024-06-TDP3', DATE '2024-06-21', DATE '2024-06-30'
UNION ALL SELECT DISTINCT strftime(day, '%Y-%m-%d'), day, day FROM {facts}
WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'"""

FILL_JUNE = "SELECT * FROM fill_facts_all WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'"
RPL_JUNE = "SELECT * FROM rpl_facts_all WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'"
RPL_JUNE_MAIL = RPL_MAIL.replace("{start}", MONTH).replace("{end}", AS_OF)
RPL_ALL_MAIL = RPL_MAIL.replace("{start}", NO_START).replace("{end}", NO_END)


def _matrix(kpi: str, fanout: bool = False, null_fill: bool = False) -> str:
    if kpi in ("sccf", "ach"):
        facts = FILL_JUNE
        if null_fill:
            facts = ("SELECT attachment_id, day, town, basepack, coalesce(ord_qty, -0.01) AS ord_qty, "
                     "coalesce(inv_qty, -0.01) AS inv_qty FROM fill_facts_all "
                     "WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'")
        head = _with(FILL_MAIL, _targets())
    else:
        facts = RPL_JUNE
        head = _with(RPL_JUNE_MAIL, _targets())
    return head + "," + _frames(kpi, facts, _one_period(MONTH, AS_OF), False, fanout).strip("\n") + "\nSELECT * FROM frame"


SCCF_MATRIX = _matrix("sccf")
QMIX_MATRIX = _matrix("qmix")
ACH_MATRIX = _matrix("ach")
SCCF_MATRIX_CATEGORY_FANOUT = _matrix("sccf", fanout=True)
SCCF_MATRIX_NULL_FILL = _matrix("sccf", null_fill=True)

STOCK_MATRIX = (_with(RPL_JUNE_MAIL, _targets()) + "," + _frames(
    "stock", f"SELECT * FROM rpl_facts_all WHERE day = {STOCK_DAY}",
    f"SELECT DISTINCT 'p' AS period, day AS a, day AS b FROM rpl_facts_all WHERE day = {STOCK_DAY}",
    False).strip("\n") + "\nSELECT * FROM frame")

FILL_PERIODS = MONTH_PERIODS.format(facts="fill_facts_all")
RPL_PERIODS = MONTH_PERIODS.format(facts="rpl_facts_all")
STOCK_DAYS = ("SELECT DISTINCT strftime(day, '%Y-%m-%d') AS period, day AS a, day AS b FROM rpl_facts_all "
              "WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'")
BOTH_FEEDS = _with(FILL_MAIL, RPL_JUNE_MAIL, _targets())

SCCF_PERIOD_FRAMES = BOTH_FEEDS + "," + _frames("sccf", FILL_JUNE, FILL_PERIODS, True).strip("\n")
QMIX_PERIOD_FRAMES = BOTH_FEEDS + "," + _frames("qmix", RPL_JUNE, RPL_PERIODS, True).strip("\n")
ACH_PERIOD_FRAMES = BOTH_FEEDS + "," + _frames("ach", FILL_JUNE, FILL_PERIODS, True).strip("\n")
STOCK_PERIOD_FRAMES = BOTH_FEEDS + "," + _frames("stock", RPL_JUNE, STOCK_DAYS, True).strip("\n")
SCCF_PERIOD_REPORTS = SCCF_PERIOD_FRAMES + "\nSELECT * FROM frame"
QMIX_PERIOD_REPORTS = QMIX_PERIOD_FRAMES + "\nSELECT * FROM frame"
ACH_PERIOD_REPORTS = ACH_PERIOD_FRAMES + "\nSELECT * FROM frame"
STOCK_PERIOD_REPORTS = STOCK_PERIOD_FRAMES + "\nSELECT * FROM frame"

# Month benchmarks over all loaded facts of June.
BENCH_CTE = """
bench AS (
  SELECT 'sccf' AS kpi, CAST(sum(inv_qty) AS DOUBLE) / NULLIF(CAST(sum(ord_qty) AS DOUBLE), 0) AS benchmark
  FROM fill_facts_all WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
  UNION ALL
  SELECT 'qmix', 1 - CAST(sum(proposed_qty) AS DOUBLE) / NULLIF(CAST(sum(norm_qty) AS DOUBLE), 0)
  FROM rpl_facts_all WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
  UNION ALL
  SELECT 'ach', CAST((SELECT sum(inv_qty) FROM fill_facts_all WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30') AS DOUBLE)
              / NULLIF(CAST((SELECT sum(tgt_cs) FROM tg) AS DOUBLE), 0)
  UNION ALL
  SELECT 'stock', CAST(sum(stock) AS DOUBLE)
  FROM rpl_facts_all WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
)"""

KPI_BENCHMARKS = _with(FILL_MAIL, RPL_JUNE_MAIL, _targets(), BENCH_CTE) + "\nSELECT * FROM bench"


def _job(kpi: str, frames: str) -> str:
    """Period frames plus the below-benchmark flag against the month benchmark."""
    return frames + "," + BENCH_CTE.strip("\n") + f"""
SELECT frame.*, coalesce(frame.{kpi} BETWEEN 0.001 AND (SELECT benchmark FROM bench WHERE kpi = '{kpi}'), false) AS below
FROM frame"""


SCCF_REPORT_JOB = _job("sccf", SCCF_PERIOD_FRAMES)
QMIX_REPORT_JOB = _job("qmix", QMIX_PERIOD_FRAMES)
ACH_REPORT_JOB = _job("ach", ACH_PERIOD_FRAMES)
STOCK_REPORT_JOB = STOCK_PERIOD_FRAMES + "\nSELECT * FROM frame"

FLAG_BELOW_BENCHMARK = (BOTH_FEEDS + "," + _frames("sccf", FILL_JUNE, _one_period(MONTH, AS_OF), False).strip("\n")
                        + "," + BENCH_CTE.strip("\n") + """
SELECT basepack, town, sccf,
       coalesce(sccf BETWEEN 0.001 AND (SELECT benchmark FROM bench WHERE kpi = 'sccf'), false) AS below
FROM frame""")

TOWN_MARGINS = SCCF_MATRIX.replace("\nSELECT * FROM frame", """,
m AS (
  SELECT town, max(town_bc) AS share,
         CAST(sum(inv_qty) AS DOUBLE) / NULLIF(CAST(sum(ord_qty) AS DOUBLE), 0) AS sccf
  FROM frame GROUP BY town
)
SELECT town,
       CAST(row_number() OVER (ORDER BY share DESC, town) AS INTEGER) AS position,
       share,
       (SELECT sum(m2.share) FROM m m2 WHERE m2.share >= m.share) AS cum_share,
       sccf
FROM m""")

BASEPACK_MARGINS = SCCF_MATRIX.replace("\nSELECT * FROM frame", """,
m AS (
  SELECT category, basepack, max(bp_bc) AS share,
         CAST(sum(inv_qty) AS DOUBLE) / NULLIF(CAST(sum(ord_qty) AS DOUBLE), 0) AS sccf
  FROM frame GROUP BY category, basepack
)
SELECT category, basepack,
       CAST(row_number() OVER (ORDER BY share DESC, basepack, category) AS INTEGER) AS position,
       share,
       (SELECT sum(m2.share) FROM m m2 WHERE m2.share >= m.share) AS cum_share,
       sccf
FROM m""")

NATIONAL_SUMMARY = SCCF_MATRIX.replace("\nSELECT * FROM frame", """
SELECT CAST(sum(inv_qty) AS DOUBLE) / NULLIF(CAST(sum(ord_qty) AS DOUBLE), 0) AS national_sccf,
       CAST(sum(inv_qty) FILTER (WHERE town NOT IN ('KEY ACCOUNTS CHAIN', 'E-COMMERCE DESK',
                                   'INSTITUTIONAL SALES', 'DUTY FREE & EXPORT')) AS DOUBLE)
       / NULLIF(CAST(sum(ord_qty) FILTER (WHERE town NOT IN ('KEY ACCOUNTS CHAIN', 'E-COMMERCE DESK',
                                   'INSTITUTIONAL SALES', 'DUTY FREE & EXPORT')) AS DOUBLE), 0) AS national_sccf_excl
FROM frame""")

SCCF_BY_CATEGORY_PERIOD = SCCF_PERIOD_FRAMES + """
SELECT period, category, CAST(sum(ord_qty) AS DECIMAL(28,2)) AS ord_qty, CAST(sum(inv_qty) AS DECIMAL(28,2)) AS inv_qty,
       CAST(sum(inv_qty) AS DOUBLE) / NULLIF(CAST(sum(ord_qty) AS DOUBLE), 0) AS sccf
FROM frame WHERE period NOT LIKE '____-__-__' GROUP BY period, category"""

STREAMING_SCCF_REFRESH = SCCF_PERIOD_FRAMES + "\nSELECT * FROM frame WHERE period NOT LIKE '____-__-__'"

# ---------------------------------------------------------------- sources

SELECT_FULFILMENT_ATTACHMENTS = _with(FILL_MAIL) + "\nSELECT attachment_id, file_name, file_day, sent_at FROM fill_chosen_all"

SELECT_REPLENISHMENT_ATTACHMENTS = _with(RPL_ALL_MAIL) + "\nSELECT attachment_id, sent_day, stored_name FROM rpl_chosen"

SKIPPED_FILL_ATTACHMENTS = _with(FILL_MAIL) + """
SELECT d.attachment_id, d.file_name, CASE WHEN d.file_day IS NULL THEN 'no_date' ELSE 'superseded' END AS reason
FROM fill_days d WHERE d.attachment_id NOT IN (SELECT attachment_id FROM fill_chosen_all)"""

LOAD_FULFILMENT = _with(FILL_MAIL) + "\nSELECT attachment_id, day, town, basepack, ord_qty, inv_qty FROM fill_facts_all"
UPSERT_FILL_FACTS = LOAD_FULFILMENT

LOAD_REPLENISHMENT = _with(RPL_ALL_MAIL) + (
    "\nSELECT attachment_id, day, town, basepack, proposed_qty, norm_qty, stock FROM rpl_facts_all")
APPEND_REPLENISHMENT_FACTS = LOAD_REPLENISHMENT

LOAD_TARGETS = """
SELECT target_month, upper(category) AS category, upper(town_name) AS town, upper(sku_name) AS basepack,
       allocation_cs AS tgt_cs, tgt_tp_cr AS tgt_cr
FROM town_sku_targets WHERE target_month = DATE '2024-06-01'"""

QUARANTINE_REPLENISHMENT_LINES = _with(RPL_ALL_MAIL) + """
SELECT attachment_id, report_date AS raw_date, town, basepack, reason FROM (
  SELECT *, CASE
    WHEN day IS NULL THEN 'date'
    WHEN raw_town IS NULL OR regexp_full_match(raw_town, '\\s*') OR raw_basepack IS NULL
         OR regexp_full_match(raw_basepack, '\\s*') THEN 'key'
    WHEN proposed_qty IS NULL AND norm_qty IS NULL AND stock IS NULL THEN 'measure'
    WHEN coalesce(proposed_qty < 0, false) OR coalesce(norm_qty < 0, false) OR coalesce(stock < 0, false) THEN 'negative'
  END AS reason FROM rpl_lines) WHERE reason IS NOT NULL"""

QUARANTINE_FULFILMENT_LINES = _with(FILL_MAIL) + """
SELECT l.attachment_id, c.file_day AS day, upper(l.local_sales_region_4) AS town, upper(l.pack_size) AS basepack,
  CASE
    WHEN l.local_sales_region_4 IS NULL OR regexp_full_match(l.local_sales_region_4, '\\s*')
      OR l.pack_size IS NULL OR regexp_full_match(l.pack_size, '\\s*') THEN 'key'
    WHEN l.cs IS NULL OR l.cs_1 IS NULL THEN 'measure'
    WHEN l.cs < 0 OR l.cs_1 < 0 THEN 'negative'
    WHEN l.cs_1 > l.cs THEN 'over'
  END AS reason
FROM fill_sheet_rows l JOIN fill_chosen_all c USING (attachment_id)
WHERE (l.local_sales_region_4 IS NULL OR regexp_full_match(l.local_sales_region_4, '\\s*')
      OR l.pack_size IS NULL OR regexp_full_match(l.pack_size, '\\s*'))
   OR l.cs IS NULL OR l.cs_1 IS NULL OR l.cs < 0 OR l.cs_1 < 0 OR l.cs_1 > l.cs"""

DAILY_FILL_CELL_SUMS = _with(FILL_MAIL) + """
SELECT day, basepack, town, CAST(sum(ord_qty) AS DECIMAL(28,2)) AS ord_qty,
       CAST(sum(inv_qty) AS DECIMAL(28,2)) AS inv_qty, count(*) AS n_lines
FROM fill_facts_all GROUP BY day, basepack, town"""

TEN_DAY_PERIODS = _with(FILL_MAIL) + """
SELECT day, CAST(CASE WHEN day(day) <= 10 THEN 1 WHEN day(day) <= 20 THEN 2 ELSE 3 END AS INTEGER) AS tdp,
       strftime(day, '%Y-%m') || '-TDP' || CASE WHEN day(day) <= 10 THEN '1' WHEN day(day) <= 20 THEN '2' ELSE '3' END AS label,
       count(*) AS n_lines
FROM fill_facts_all GROUP BY day"""

TARGET_ROLLUPS = _with(_targets()) + """,
r AS (
  SELECT 'basepack' AS level, basepack, NULL AS town, sum(tgt_cs) AS tgt_cs, sum(tgt_cr) AS tgt_cr
  FROM tg GROUP BY basepack
  UNION ALL SELECT 'town', NULL, town, sum(tgt_cs), sum(tgt_cr) FROM tg GROUP BY town
  UNION ALL SELECT 'cell', basepack, town, sum(tgt_cs), sum(tgt_cr) FROM tg GROUP BY basepack, town
  UNION ALL SELECT 'total', NULL, NULL, sum(tgt_cs), sum(tgt_cr) FROM tg
)
SELECT level, basepack, town, CAST(tgt_cs AS DECIMAL(28,2)) AS tgt_cs, CAST(tgt_cr AS DECIMAL(38,10)) AS tgt_cr FROM r"""

CATEGORY_MAP = _with(_targets()) + """
SELECT p.basepack, p.category, CAST(n.n AS INTEGER) AS n_categories
FROM (SELECT DISTINCT basepack, category FROM tg WHERE basepack IS NOT NULL) p
JOIN (SELECT basepack, count(DISTINCT category) AS n FROM tg WHERE basepack IS NOT NULL GROUP BY 1) n USING (basepack)"""

CONTRIBUTION_SHARE = _with(_targets()) + """,
tot AS (SELECT sum(tgt_cr) AS t FROM tg)
SELECT 'basepack' AS axis, basepack AS member,
       coalesce(CAST(sum(tgt_cr) AS DOUBLE) / NULLIF(CAST((SELECT t FROM tot) AS DOUBLE), 0), 0) AS share
FROM tg WHERE basepack IS NOT NULL GROUP BY basepack
UNION ALL
SELECT 'town', town, coalesce(CAST(sum(tgt_cr) AS DOUBLE) / NULLIF(CAST((SELECT t FROM tot) AS DOUBLE), 0), 0)
FROM tg WHERE town IS NOT NULL GROUP BY town"""

RECONCILE_TARGETS = _with(FILL_MAIL, _targets()) + """,
a AS (SELECT basepack, town, sum(inv_qty) AS v FROM fill_facts_all
      WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' GROUP BY 1, 2),
t AS (SELECT basepack, town, sum(tgt_cs) AS v FROM tg GROUP BY 1, 2)
SELECT a.basepack, a.town, CAST(a.v AS DECIMAL(28,2)) AS inv_qty_till_date, CAST(t.v AS DECIMAL(28,2)) AS tgt_cs
FROM a LEFT JOIN t ON a.basepack = t.basepack AND a.town = t.town
UNION ALL
SELECT t.basepack, t.town, NULL, CAST(t.v AS DECIMAL(28,2))
FROM t WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.basepack = t.basepack AND a.town = t.town)"""

REPEATED_LINE_AUDIT = """
SELECT attachment_id, 'replenishment' AS feed, count(*) AS n_lines,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rpl_sheet_rows r2 WHERE r2.attachment_id = r.attachment_id)) AS n_repeats
FROM rpl_sheet_rows r GROUP BY attachment_id
UNION ALL
SELECT attachment_id, 'fill', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fill_sheet_rows f2 WHERE f2.attachment_id = f.attachment_id))
FROM fill_sheet_rows f GROUP BY attachment_id"""

KEY_SPELLING_VARIANTS = _with(RPL_ALL_MAIL, FILL_MAIL) + r""",
v AS (
  SELECT 'town' AS axis, town AS value FROM rpl_facts_all UNION ALL SELECT 'basepack', basepack FROM rpl_facts_all
  UNION ALL SELECT 'town', town FROM fill_facts_all UNION ALL SELECT 'basepack', basepack FROM fill_facts_all
  UNION ALL SELECT 'town', upper(town_name) FROM town_sku_targets UNION ALL SELECT 'basepack', upper(sku_name) FROM town_sku_targets
)
SELECT axis, regexp_replace(value, '^\s+|\s+$', '', 'g') AS trimmed,
       CAST(count(DISTINCT value) AS INTEGER) AS n_variants, count(*) AS n_rows
FROM v WHERE value IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT value) >= 2"""

UNMATCHED_KEYS = _with(RPL_ALL_MAIL, FILL_MAIL, _targets()) + """,
t AS (SELECT 'town' AS axis, town AS member FROM tg UNION SELECT 'basepack', basepack FROM tg),
f AS (SELECT 'town' AS axis, town AS member FROM fill_facts_all WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
      UNION SELECT 'basepack', basepack FROM fill_facts_all WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'),
r AS (SELECT 'town' AS axis, town AS member FROM rpl_facts_all WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
      UNION SELECT 'basepack', basepack FROM rpl_facts_all WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'),
allm AS (SELECT * FROM t UNION SELECT * FROM f UNION SELECT * FROM r)
SELECT axis, member,
       EXISTS (SELECT 1 FROM t WHERE t.axis = allm.axis AND t.member = allm.member) AS in_targets,
       EXISTS (SELECT 1 FROM f WHERE f.axis = allm.axis AND f.member = allm.member) AS in_fill,
       EXISTS (SELECT 1 FROM r WHERE r.axis = allm.axis AND r.member = allm.member) AS in_rpl
FROM allm WHERE member IS NOT NULL
  AND NOT (EXISTS (SELECT 1 FROM t WHERE t.axis = allm.axis AND t.member = allm.member)
       AND EXISTS (SELECT 1 FROM f WHERE f.axis = allm.axis AND f.member = allm.member)
       AND EXISTS (SELECT 1 FROM r WHERE r.axis = allm.axis AND r.member = allm.member))"""

REPLENISHMENT_ARRIVAL_LAG = _with(RPL_ALL_MAIL) + """
SELECT day, CAST(date_diff('day', day, sent_day) AS INTEGER) AS lag_days, count(*) AS n_lines
FROM rpl_facts_all GROUP BY 1, 2"""

RESENT_SHEET_REVISIONS = _with(FILL_MAIL) + """,
q AS (SELECT * FROM fill_days WHERE file_day IS NOT NULL),
firsts AS (SELECT file_name, attachment_id FROM q
           QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY sent_at, attachment_id) = 1
               AND count(*) OVER (PARTITION BY file_name) >= 2),
lasts AS (SELECT file_name, attachment_id FROM q
          QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY sent_at DESC, attachment_id DESC) = 1
              AND count(*) OVER (PARTITION BY file_name) >= 2),
s AS (SELECT attachment_id, upper(pack_size) AS basepack, upper(local_sales_region_4) AS town, sum(cs_1) AS inv
      FROM fill_sheet_rows GROUP BY 1, 2, 3),
fc AS (SELECT firsts.file_name, s.basepack, s.town, s.inv FROM firsts JOIN s USING (attachment_id)),
lc AS (SELECT lasts.file_name, s.basepack, s.town, s.inv FROM lasts JOIN s USING (attachment_id)),
keys AS (SELECT file_name, basepack, town FROM fc UNION SELECT file_name, basepack, town FROM lc)
SELECT k.file_name, k.basepack, k.town, CAST(fc.inv AS DECIMAL(28,2)) AS first_inv, CAST(lc.inv AS DECIMAL(28,2)) AS last_inv
FROM keys k
LEFT JOIN fc ON fc.file_name = k.file_name AND fc.basepack IS NOT DISTINCT FROM k.basepack AND fc.town IS NOT DISTINCT FROM k.town
LEFT JOIN lc ON lc.file_name = k.file_name AND lc.basepack IS NOT DISTINCT FROM k.basepack AND lc.town IS NOT DISTINCT FROM k.town
WHERE fc.inv IS DISTINCT FROM lc.inv"""

MONTHLY_NATIONAL_HISTORY = _with(RPL_ALL_MAIL, FILL_MAIL) + """,
f AS (SELECT date_trunc('month', day)::DATE AS month, sum(ord_qty) AS o, sum(inv_qty) AS i, count(*) AS n
      FROM fill_facts_all GROUP BY 1),
r AS (SELECT date_trunc('month', day)::DATE AS month, sum(proposed_qty) AS p, sum(norm_qty) AS q, count(*) AS n
      FROM rpl_facts_all GROUP BY 1),
t AS (SELECT date_trunc('month', target_month)::DATE AS month, sum(allocation_cs) AS c FROM town_sku_targets GROUP BY 1),
m AS (SELECT month FROM f UNION SELECT month FROM r UNION SELECT month FROM t)
SELECT m.month,
       CAST(f.i AS DOUBLE) / NULLIF(CAST(f.o AS DOUBLE), 0) AS sccf,
       1 - CAST(r.p AS DOUBLE) / NULLIF(CAST(r.q AS DOUBLE), 0) AS qmix,
       CAST(f.i AS DOUBLE) / NULLIF(CAST(t.c AS DOUBLE), 0) AS ach,
       coalesce(f.n, 0) AS n_fill_lines, coalesce(r.n, 0) AS n_rpl_lines
FROM m LEFT JOIN f USING (month) LEFT JOIN r USING (month) LEFT JOIN t USING (month)"""

TOWN_KPI_SCORECARD = _with(RPL_JUNE_MAIL, FILL_MAIL, _targets()) + """,
ff AS (SELECT * FROM fill_facts_all WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' AND town IS NOT NULL),
rf AS (SELECT * FROM rpl_facts_all WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' AND town IS NOT NULL),
towns AS (SELECT town FROM ff UNION SELECT town FROM rf UNION SELECT town FROM tg WHERE town IS NOT NULL),
sold AS (SELECT DISTINCT basepack, town FROM ff WHERE basepack IS NOT NULL),
last_day AS (SELECT town, max(day) AS d FROM rf GROUP BY town)
SELECT w.town,
  (SELECT CAST(sum(inv_qty) AS DOUBLE) / NULLIF(CAST(sum(ord_qty) AS DOUBLE), 0) FROM ff WHERE ff.town = w.town) AS sccf,
  (SELECT 1 - CAST(sum(proposed_qty) AS DOUBLE) / NULLIF(CAST(sum(norm_qty) AS DOUBLE), 0) FROM rf WHERE rf.town = w.town) AS qmix,
  CAST((SELECT sum(inv_qty) FROM ff WHERE ff.town = w.town) AS DOUBLE)
    / NULLIF(CAST((SELECT sum(tg.tgt_cs) FROM tg JOIN sold ON sold.basepack = tg.basepack AND sold.town = tg.town
                   WHERE tg.town = w.town) AS DOUBLE), 0) AS ach,
  CAST((SELECT sum(stock) FROM rf JOIN last_day l ON l.town = rf.town AND l.d = rf.day WHERE rf.town = w.town) AS DECIMAL(28,2)) AS stock,
  (SELECT d FROM last_day WHERE last_day.town = w.town) AS stock_day,
  coalesce(CAST((SELECT sum(tgt_cr) FROM tg WHERE tg.town = w.town) AS DOUBLE)
           / NULLIF(CAST((SELECT sum(tgt_cr) FROM tg) AS DOUBLE), 0), 0) AS share
FROM towns w"""

# ---------------------------------------------------------------- trends and alerts

def _trend(kpi: str) -> str:
    measures, value = KPI_SQL[kpi]
    if kpi in ("sccf", "ach"):
        head = _with(FILL_MAIL, _targets())
        facts = FILL_JUNE
    else:
        head = _with(RPL_JUNE_MAIL, _targets())
        facts = RPL_JUNE
    if kpi == "ach":
        base = f"""
d AS (SELECT day, basepack, town, sum(inv_qty) AS inv_qty FROM ({facts}) GROUP BY 1, 2, 3),
k AS (SELECT d.*, t.tgt_cs FROM d JOIN (SELECT basepack, town, sum(tgt_cs) AS tgt_cs FROM tg GROUP BY 1, 2) t
      ON t.basepack = d.basepack AND t.town = d.town)"""
        cols = ["inv_qty", "tgt_cs"]
        src = "k"
        casts = {"inv_qty": "DECIMAL(28,2)", "tgt_cs": "DECIMAL(38,2)"}
    else:
        base = f"\nk AS ({facts})"
        cols = measures
        src = "k"
        casts = {m: "DECIMAL(28,2)" for m in measures}
    sel = ", ".join(f"CAST(sum({c}) AS {casts[c]}) AS {c}" for c in cols)
    kv = f", {value} AS {kpi}" if value else ""
    names = ", ".join(cols)
    return head + "," + base.strip("\n") + f""",
g AS (
  SELECT day, basepack, town, {sel} FROM {src} GROUP BY day, basepack, town
  UNION ALL SELECT day, 'overall', town, {sel} FROM {src} GROUP BY day, town
  UNION ALL SELECT day, basepack, 'overall', {sel} FROM {src} GROUP BY day, basepack
)
SELECT day, basepack, town, {names}{kv} FROM g"""


SCCF_TREND = _trend("sccf")
QMIX_TREND = _trend("qmix")
ACH_TREND = _trend("ach")
STOCK_TREND = _trend("stock")

def _streak_sql(tail: str) -> str:
    """The fill-rate trend, its latest day and the keys below 90% on each of the last five days."""
    head, _, rest = SCCF_TREND.partition(",\ng AS (")
    g_only = rest[:rest.rindex("\nSELECT day, basepack, town")]
    return (head + ",\ng AS (" + g_only + """,
tr AS (SELECT day, basepack, town, ord_qty, inv_qty,
              CAST(inv_qty AS DOUBLE) / NULLIF(CAST(ord_qty AS DOUBLE), 0) AS sccf FROM g),
lastd AS (SELECT max(day) AS l FROM tr),
streak AS (
  SELECT basepack, town, CAST((SELECT l FROM lastd) AS DATE) AS run_end FROM tr
  WHERE day BETWEEN CAST((SELECT l FROM lastd) - INTERVAL 4 DAY AS DATE) AND (SELECT l FROM lastd) AND sccf < 0.9
  GROUP BY basepack, town HAVING count(*) = 5
)""" + tail)


TRAILING_STREAK = _streak_sql("\nSELECT * FROM streak")

_ALERTS = """,
alerts AS (
  SELECT s.town, s.basepack, t.tgt_cr,
         CAST(row_number() OVER (PARTITION BY s.town ORDER BY t.tgt_cr DESC NULLS LAST, s.basepack) AS INTEGER) AS rank
  FROM streak s JOIN (SELECT basepack, town, sum(tgt_cr) AS tgt_cr FROM tg GROUP BY 1, 2) t
    ON t.basepack = s.basepack AND t.town = s.town
  WHERE s.town IS NOT NULL AND s.town <> 'overall' AND s.basepack <> 'overall'
    AND s.town NOT IN ('KEY ACCOUNTS CHAIN', 'E-COMMERCE DESK', 'INSTITUTIONAL SALES', 'DUTY FREE & EXPORT',
                       'DUTY FREE & EXPORTS')
)"""

STREAK_ALERTS = _streak_sql(_ALERTS + """
SELECT town, rank, basepack, CAST(tgt_cr AS DECIMAL(38,10)) AS tgt_cr FROM alerts WHERE rank <= 5""")

ALERT_MESSAGES = _streak_sql(_ALERTS + """
SELECT town, CAST(count(*) AS INTEGER) AS n,
       'Town ' || town || ': ' || count(*) || ' pack(s) below 90% case fill on each of the last 5 days: '
       || string_agg(basepack, '; ' ORDER BY rank) || '.' AS message
FROM alerts WHERE rank <= 5 GROUP BY town""")

ENRICH_ALERTS = _streak_sql("""
SELECT t.basepack, t.town, t.category, t.tgt_cr FROM streak s JOIN tg t ON t.basepack = s.basepack AND t.town = s.town""")

NEXT_BAD_DATES = _streak_sql("""
SELECT basepack, town, day,
       lead(day, 1) OVER w AS next_1, lead(day, 2) OVER w AS next_2,
       lead(day, 3) OVER w AS next_3, lead(day, 4) OVER w AS next_4
FROM tr WHERE sccf < 0.9
WINDOW w AS (PARTITION BY basepack, town ORDER BY day)""")

SHORTAGE_EPISODES = _with(FILL_MAIL) + """,
d AS (SELECT day, basepack, town, sum(ord_qty) AS o, sum(inv_qty) AS i FROM fill_facts_all
      WHERE basepack IS NOT NULL AND town IS NOT NULL GROUP BY 1, 2, 3),
b AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY basepack, town ORDER BY day) AS INTEGER) AS grp
      FROM d WHERE CAST(i AS DOUBLE) / NULLIF(CAST(o AS DOUBLE), 0) < 0.9)
SELECT basepack, town, min(day) AS start_day, max(day) AS end_day,
       CAST(date_diff('day', min(day), max(day)) + 1 AS INTEGER) AS n_days,
       CAST(sum(o) AS DECIMAL(28,2)) AS ord_qty, CAST(sum(i) AS DECIMAL(28,2)) AS inv_qty,
       CAST(sum(i) AS DOUBLE) / NULLIF(CAST(sum(o) AS DOUBLE), 0) AS sccf
FROM b GROUP BY basepack, town, grp"""

DISPLAY_SENTINELS = (
    "SELECT 'sccf' AS kpi, basepack, town, coalesce(sccf, -0.01) AS value FROM (" + SCCF_MATRIX + ")\n"
    "UNION ALL\n"
    "SELECT 'stock', basepack, town, coalesce(CAST(stock AS DOUBLE), -1) FROM (" + STOCK_MATRIX + ")")

# Month-to-date and ten-day frames from mail sent before 1 July (what the last daily run sees).
REPLACE_ROLLING_REPORTS = SCCF_PERIOD_FRAMES.replace(
    "WHERE sent_at IS NOT NULL AND coalesce(strpos(lower(subject), 'secondary ccfot') > 0, false)",
    "WHERE sent_at IS NOT NULL AND sent_at < TIMESTAMP '2024-07-01 00:00:00'"
    " AND coalesce(strpos(lower(subject), 'secondary ccfot') > 0, false)", 1) + (
    "\nSELECT * FROM frame WHERE period NOT LIKE '____-__-__'")

# Stored (kpi, month, period) after the four monthly jobs of June.
LIST_STORED_REPORTS = _with(FILL_MAIL, RPL_JUNE_MAIL) + """,
fixed AS (SELECT * FROM (VALUES ('2024-06-MTD'), ('2024-06-TDP1'), ('2024-06-TDP2'), ('2024-06-TDP3'),
                                ('2024-06-trends')) v(period)),
fill_labels AS (SELECT DISTINCT strftime(day, '%Y-%m-%d') AS period FROM fill_facts_all
              WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'),
rpl_labels AS (SELECT DISTINCT strftime(day, '%Y-%m-%d') AS period FROM rpl_facts_all
             WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30')
SELECT 'sccf' AS kpi, '2024-06' AS month, period FROM (SELECT * FROM fill_labels UNION SELECT * FROM fixed)
UNION ALL SELECT 'ach', '2024-06', period FROM (SELECT * FROM fill_labels UNION SELECT * FROM fixed)
UNION ALL SELECT 'qmix', '2024-06', period FROM (SELECT * FROM rpl_labels UNION SELECT * FROM fixed)
UNION ALL SELECT 'stock', '2024-06', period FROM (SELECT * FROM rpl_labels UNION SELECT '2024-06-trends')"""

# ---------------------------------------------------------------- senders and supply

# Chosen fill sheets with the region code at the end of tokens 4 to 6 of their names.
FILL_REGIONS = r"""
fill_regions AS (
  SELECT c.attachment_id, c.file_day,
         upper(nullif(regexp_extract(substr(t.j, greatest(length(t.j) - 8, 1)), '^_([A-Za-z0-9]{3})\.[xX][lL][sS][xX]$', 1), '')) AS region
  FROM fill_chosen_all c JOIN fill_txt t USING (attachment_id)
)"""

FILL_RATE_BY_SENDER = _with(FILL_MAIL, FILL_REGIONS) + """
SELECT r.region, count(DISTINCT r.attachment_id) AS n_sheets, CAST(sum(l.cs) AS DECIMAL(28,2)) AS ord_qty,
       CAST(sum(l.cs_1) AS DECIMAL(28,2)) AS inv_qty,
       CAST(sum(l.cs_1) AS DOUBLE) / NULLIF(CAST(sum(l.cs) AS DOUBLE), 0) AS sccf
FROM fill_regions r LEFT JOIN fill_sheet_rows l USING (attachment_id) GROUP BY r.region"""

MISSING_FILL_SHEETS = _with(FILL_MAIL, FILL_REGIONS) + """
SELECT r.region, CAST(d.day AS DATE) AS day,
       (SELECT max(s.file_day) FROM fill_regions s WHERE s.region = r.region AND s.file_day < d.day) AS last_day
FROM (SELECT DISTINCT region FROM fill_regions WHERE region IS NOT NULL) r,
     (SELECT unnest(generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS day) d
WHERE NOT EXISTS (SELECT 1 FROM fill_regions s WHERE s.region = r.region AND s.file_day = d.day)"""

LATE_SHEET_IMPACT = _with(FILL_MAIL) + """,
copies AS (
  SELECT attachment_id, date_trunc('month', file_day)::DATE AS month, file_name,
         row_number() OVER (PARTITION BY file_name ORDER BY sent_at, attachment_id) = 1 AS is_first,
         row_number() OVER (PARTITION BY file_name ORDER BY sent_at DESC, attachment_id DESC) = 1 AS is_final
  FROM fill_days WHERE file_day IS NOT NULL
),
names AS (SELECT month, file_name, count(*) AS n FROM copies GROUP BY 1, 2),
rates AS (
  SELECT month, CAST(sum(cs_1) FILTER (is_first) AS DOUBLE) / NULLIF(CAST(sum(cs) FILTER (is_first) AS DOUBLE), 0) AS a,
         CAST(sum(cs_1) FILTER (is_final) AS DOUBLE) / NULLIF(CAST(sum(cs) FILTER (is_final) AS DOUBLE), 0) AS b
  FROM copies JOIN fill_sheet_rows USING (attachment_id) GROUP BY month
)
SELECT n.month, n.n_sheets, n.n_resent, a AS sccf_first, b AS sccf_final, b - a AS change
FROM (SELECT month, count(*) AS n_sheets, count(*) FILTER (n > 1) AS n_resent FROM names GROUP BY month) n
LEFT JOIN rates USING (month)"""

LOST_SALES_CAUSES = _with(FILL_MAIL, RPL_ALL_MAIL) + """,
f AS (SELECT day, basepack, town, sum(ord_qty) - sum(inv_qty) AS unfilled FROM fill_facts_all
      WHERE basepack IS NOT NULL AND town IS NOT NULL GROUP BY 1, 2, 3 HAVING sum(inv_qty) < sum(ord_qty)),
s AS (SELECT day, basepack, town, sum(stock) AS stock FROM rpl_facts_all GROUP BY 1, 2, 3),
v AS (SELECT target_month, upper(sku_name) AS basepack,
             CAST(sum(tgt_tp_cr) AS DOUBLE) / NULLIF(CAST(sum(allocation_cs) AS DOUBLE), 0) AS per_case
      FROM town_sku_targets WHERE tgt_tp_cr IS NOT NULL AND allocation_cs IS NOT NULL GROUP BY 1, 2)
SELECT f.day, f.basepack, f.town, CAST(f.unfilled AS DECIMAL(28,2)) AS unfilled, CAST(s.stock AS DECIMAL(28,2)) AS stock,
       CASE WHEN s.stock IS NULL THEN 'unknown' WHEN s.stock >= f.unfilled THEN 'in_stock' ELSE 'short' END AS cause,
       CAST(f.unfilled AS DOUBLE) * v.per_case AS lost_cr
FROM f LEFT JOIN s USING (day, basepack, town)
LEFT JOIN v ON v.basepack = f.basepack AND v.target_month = date_trunc('month', f.day)"""

STOCK_COVER_DAYS = _with(RPL_JUNE_MAIL) + """,
r AS (SELECT * FROM rpl_facts_all WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'),
c AS (SELECT basepack, town, max(day) FILTER (stock IS NOT NULL) AS stock_day,
             CAST(sum(norm_qty) AS DOUBLE) / NULLIF(count(DISTINCT day) FILTER (norm_qty IS NOT NULL), 0) AS norm_per_day
      FROM r GROUP BY 1, 2),
s AS (SELECT c.*, (SELECT sum(r.stock) FROM r WHERE r.day = c.stock_day AND r.basepack IS NOT DISTINCT FROM c.basepack
                   AND r.town IS NOT DISTINCT FROM c.town) AS stock FROM c)
SELECT basepack, town, stock_day, CAST(stock AS DECIMAL(28,2)) AS stock, norm_per_day,
       CAST(stock AS DOUBLE) / NULLIF(norm_per_day, 0) AS cover_days
FROM s"""

FILL_RATE_DRIVERS = _with(FILL_MAIL) + """,
c AS (SELECT date_trunc('month', day)::DATE AS month, coalesce(basepack, chr(1)) AS basepack, coalesce(town, chr(1)) AS town,
             CAST(coalesce(sum(ord_qty), 0) AS DOUBLE) AS o, CAST(coalesce(sum(inv_qty), 0) AS DOUBLE) AS i
      FROM fill_facts_all GROUP BY 1, 2, 3),
t AS (SELECT month, sum(o) AS o, sum(i) AS i FROM c GROUP BY month),
m AS (SELECT b.month, b.o AS all1, a.o AS all0, a.i / a.o AS rate
      FROM t b JOIN t a ON b.month = a.month + INTERVAL 1 MONTH WHERE a.o <> 0 AND b.o <> 0),
k AS (SELECT m.*, c.basepack, c.town FROM m JOIN c ON c.month = m.month
      UNION SELECT m.*, c.basepack, c.town FROM m JOIN c ON m.month = c.month + INTERVAL 1 MONTH),
x AS (SELECT k.*, coalesce(b.o, 0) AS o1, coalesce(b.i, 0) AS i1, coalesce(a.o, 0) AS o0, coalesce(a.i, 0) AS i0 FROM k
      LEFT JOIN c b ON b.month = k.month AND b.basepack = k.basepack AND b.town = k.town
      LEFT JOIN c a ON k.month = a.month + INTERVAL 1 MONTH AND a.basepack = k.basepack AND a.town = k.town),
y AS (SELECT *, (i1 - rate * o1) / all1 - (i0 - rate * o0) / all0 AS change,
             CASE WHEN o0 = 0 THEN 0 ELSE (o1 / all1 - o0 / all0) * (i0 / o0 - rate) END AS mix_effect FROM x)
SELECT month, nullif(basepack, chr(1)) AS basepack, nullif(town, chr(1)) AS town, change, mix_effect, change - mix_effect AS rate_effect
FROM y"""

# Each query's SQL, for the queries whose result SQL states exactly.
QUERIES: dict[str, str] = {
    "select_replenishment_attachments": SELECT_REPLENISHMENT_ATTACHMENTS,
    "select_fulfilment_attachments": SELECT_FULFILMENT_ATTACHMENTS,
    "skipped_fill_attachments": SKIPPED_FILL_ATTACHMENTS,
    "load_replenishment": LOAD_REPLENISHMENT,
    "load_fulfilment": LOAD_FULFILMENT,
    "load_targets": LOAD_TARGETS,
    "quarantine_replenishment_lines": QUARANTINE_REPLENISHMENT_LINES,
    "quarantine_fulfilment_lines": QUARANTINE_FULFILMENT_LINES,
    "daily_fill_cell_sums": DAILY_FILL_CELL_SUMS,
    "ten_day_periods": TEN_DAY_PERIODS,
    "target_rollups": TARGET_ROLLUPS,
    "category_map": CATEGORY_MAP,
    "contribution_share": CONTRIBUTION_SHARE,
    "repeated_line_audit": REPEATED_LINE_AUDIT,
    "key_spelling_variants": KEY_SPELLING_VARIANTS,
    "unmatched_keys": UNMATCHED_KEYS,
    "replenishment_arrival_lag": REPLENISHMENT_ARRIVAL_LAG,
    "resent_sheet_revisions": RESENT_SHEET_REVISIONS,
    "sccf_matrix": SCCF_MATRIX,
    "qmix_matrix": QMIX_MATRIX,
    "ach_matrix": ACH_MATRIX,
    "stock_matrix": STOCK_MATRIX,
    "sccf_matrix_null_fill": SCCF_MATRIX_NULL_FILL,
    "sccf_matrix_category_fanout": SCCF_MATRIX_CATEGORY_FANOUT,
    "sccf_period_reports": SCCF_PERIOD_REPORTS,
    "qmix_period_reports": QMIX_PERIOD_REPORTS,
    "ach_period_reports": ACH_PERIOD_REPORTS,
    "stock_period_reports": STOCK_PERIOD_REPORTS,
    "town_margins": TOWN_MARGINS,
    "basepack_margins": BASEPACK_MARGINS,
    "national_summary": NATIONAL_SUMMARY,
    "kpi_benchmarks": KPI_BENCHMARKS,
    "flag_below_benchmark": FLAG_BELOW_BENCHMARK,
    "display_sentinels": DISPLAY_SENTINELS,
    "reconcile_targets": RECONCILE_TARGETS,
    "sccf_by_category_period": SCCF_BY_CATEGORY_PERIOD,
    "monthly_national_history": MONTHLY_NATIONAL_HISTORY,
    "town_kpi_scorecard": TOWN_KPI_SCORECARD,
    "sccf_trend": SCCF_TREND,
    "qmix_trend": QMIX_TREND,
    "ach_trend": ACH_TREND,
    "stock_trend": STOCK_TREND,
    "trailing_streak": TRAILING_STREAK,
    "next_bad_dates": NEXT_BAD_DATES,
    "streak_alerts": STREAK_ALERTS,
    "alert_messages": ALERT_MESSAGES,
    "enrich_alerts": ENRICH_ALERTS,
    "shortage_episodes": SHORTAGE_EPISODES,
    "sccf_report_job": SCCF_REPORT_JOB,
    "qmix_report_job": QMIX_REPORT_JOB,
    "ach_report_job": ACH_REPORT_JOB,
    "stock_report_job": STOCK_REPORT_JOB,
    "upsert_fill_facts": UPSERT_FILL_FACTS,
    "append_replenishment_facts": APPEND_REPLENISHMENT_FACTS,
    "replace_rolling_reports": REPLACE_ROLLING_REPORTS,
    "list_stored_reports": LIST_STORED_REPORTS,
    "fill_rate_by_sender": FILL_RATE_BY_SENDER,
    "missing_fill_sheets": MISSING_FILL_SHEETS,
    "late_sheet_impact": LATE_SHEET_IMPACT,
    "lost_sales_causes": LOST_SALES_CAUSES,
    "stock_cover_days": STOCK_COVER_DAYS,
    "fill_rate_drivers": FILL_RATE_DRIVERS,
}
