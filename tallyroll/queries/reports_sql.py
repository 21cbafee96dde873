"""DuckDB SQL equivalents of the report queries, computed from row-level data."""

TOTAL = "CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2))"
CENTS = "CAST(CAST(amount AS DECIMAL(38,2)) * 100 AS HUGEINT)"
FIGURES = f"""{TOTAL} AS total, count(DISTINCT name) AS member_count,
    {TOTAL}::DOUBLE / nullif(count(DISTINCT name), 0) AS avg_per_member"""

BASE = f"""base AS (
    SELECT *, name || ' (' || party || ')' AS member_label, strftime(expense_date, '%Y-%m') AS month,
           year(expense_date)::INT AS year, {CENTS} AS cents
    FROM expenses JOIN members USING (member_id))"""

ENRICHED_EXPENSES = f"""WITH {BASE}
SELECT doc_code, member_id, name, party, expense_date, amount, category, member_label, month FROM base"""

PERIOD_FILTER = f"{ENRICHED_EXPENSES} WHERE month BETWEEN '2023-03' AND '2024-02'"

PERIOD_OPTIONS = f"""WITH {BASE}
SELECT month, (row_number() OVER (ORDER BY month))::INT AS position FROM base GROUP BY month"""

MEMBER_OPTIONS = f"""WITH {BASE}
SELECT member_label, row_number() OVER (ORDER BY member_label) AS position FROM base
WHERE month BETWEEN '2024-01' AND '2024-12' AND party IN ('PQZ', 'MZQ', 'VEREDAL', 'S/P') AND member_label IS NOT NULL
GROUP BY member_label"""

OVERVIEW_KPIS = f"""WITH {BASE}
SELECT total, member_count, coalesce(avg_per_member, 0) AS avg_per_member FROM (SELECT {FIGURES} FROM base)"""

_PARTIES = f"{BASE}, parties AS (SELECT party, {FIGURES} FROM base WHERE party IS NOT NULL GROUP BY party)"

PARTY_RANKING_TOTAL = f"""WITH {_PARTIES}
SELECT party, (row_number() OVER (ORDER BY total DESC, party))::INT AS position, total, member_count, avg_per_member
FROM parties"""

PARTY_RANKING_AVERAGE = f"""WITH {_PARTIES}
SELECT party, (row_number() OVER (ORDER BY avg_per_member DESC NULLS LAST, party))::INT AS position, avg_per_member,
       (SELECT coalesce(avg_per_member, 0) FROM (SELECT {FIGURES} FROM base)) AS overall_avg
FROM parties"""

TOP_SPENDERS = f"""WITH {BASE}
SELECT (row_number() OVER (ORDER BY {TOTAL} DESC, name, party))::INT AS position, name, party, {TOTAL} AS total
FROM base WHERE member_label IS NOT NULL GROUP BY name, party QUALIFY position <= 3"""

MONTHLY_PARTY_RANKING = f"""WITH {BASE}, ranked AS (
    SELECT month, party, (row_number() OVER (PARTITION BY month ORDER BY {TOTAL} DESC, party))::INT AS position,
           {FIGURES}
    FROM base WHERE party IS NOT NULL GROUP BY month, party)
SELECT r.*, p.position AS previous_position
FROM ranked r LEFT JOIN ranked p
  ON p.party = r.party AND p.month = strftime((r.month || '-01')::DATE - 1, '%Y-%m')"""

TOP_SPENDERS_BY_PARTY = f"""WITH {BASE}, totals AS (
    SELECT year, party, name, {TOTAL} AS total FROM base WHERE member_label IS NOT NULL GROUP BY ALL)
SELECT year, party, (row_number() OVER (PARTITION BY year, party ORDER BY total DESC, name))::INT AS position,
       name, total, avg(total) OVER (PARTITION BY year, party) AS party_avg
FROM totals QUALIFY position <= 3"""

SPENDING_ROLLUP = f"""WITH {BASE}
SELECT (3 - grouping(year) - grouping(party) - grouping(state))::INT AS depth, year, party, state, {FIGURES}
FROM base GROUP BY ROLLUP (year, party, state) HAVING count(*) > 0"""

MEMBER_COMPARISON = f"""WITH {BASE}
SELECT member_label, {TOTAL} AS total FROM base WHERE member_label IS NOT NULL GROUP BY ALL"""

FORMATTED_AMOUNTS = f"""
SELECT member_label,
       'R$ ' || IF(total < 0, '-', '') || format('{{:,}}', trunc(abs(total))::HUGEINT) || right(total::VARCHAR, 3)
           AS total_grouped,
       'R$ ' || total::VARCHAR AS total_plain
FROM ({MEMBER_COMPARISON})"""

MONTHLY_TREND = f"""WITH {BASE}
SELECT month, member_label, {TOTAL} AS total FROM base WHERE member_label IS NOT NULL GROUP BY ALL"""


def _category_totals_sql(rows: str, group_cols: str) -> str:
    return f"""SELECT {group_cols}, category, {TOTAL} AS a, sum({TOTAL}) OVER (PARTITION BY {group_cols}) AS t
    FROM {rows} WHERE member_label IS NOT NULL AND category IS NOT NULL GROUP BY {group_cols}, category"""


def pie_slices_sql(rows: str, group_cols: str) -> str:
    """Build the SQL for category slices, with one pie chart per distinct combination of `group_cols`."""
    return f"""SELECT *, total::DOUBLE / nullif(sum(total) OVER (PARTITION BY {group_cols}), 0)::DOUBLE AS slice_share FROM (
    SELECT {group_cols}, IF(is_other, 'Outros', category) AS category, is_other, sum(a) AS total
    FROM (SELECT *, NOT IF(t = 0, a > 0, 50 * a * sign(t) >= abs(t)) AS is_other FROM ({_category_totals_sql(rows, group_cols)}))
    GROUP BY ALL HAVING NOT is_other OR sum(a) > 0)"""


CATEGORY_TOTALS = f"""WITH {BASE}
SELECT member_label, category, a AS total, a::DOUBLE / nullif(t, 0)::DOUBLE AS share
FROM ({_category_totals_sql("base", "member_label")})"""

CATEGORY_BREAKDOWN = f"WITH {BASE} {pie_slices_sql('base', 'member_label')}"

CATEGORY_DICTIONARY = f"""WITH {BASE}, indexed AS (
    SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS category_index
    FROM base WHERE category IS NOT NULL GROUP BY category)
SELECT category, category_index, IF(category = 'Outros', -1, category_index % 26) AS slot
FROM indexed FULL JOIN (SELECT 'Outros' AS category) USING (category)"""

MEMBER_RUNNING_TOTALS = f"""WITH spent AS (
    SELECT * FROM ({MONTHLY_TREND}) WHERE month BETWEEN '2022-01' AND '2024-12'
), grid AS (
    SELECT member_label,
           strftime(unnest(generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)), '%Y-%m') AS month
    FROM (SELECT DISTINCT member_label FROM spent)
), filled AS (
    SELECT member_label, month, coalesce(total, 0) AS total FROM grid LEFT JOIN spent USING (member_label, month))
SELECT *, sum(total) OVER (PARTITION BY member_label, left(month, 4) ORDER BY month) AS year_to_date,
       avg(total) OVER (PARTITION BY member_label ORDER BY month ROWS 2 PRECEDING) AS moving_avg
FROM filled"""

OUTLIER_THRESHOLD = f"""WITH {BASE}
SELECT count(amount) AS amount_count, avg(amount) AS mean_amount, 10 * avg(amount) AS threshold FROM base"""

CATEGORY_OUTLIERS = f"""WITH {BASE}
SELECT doc_code, member_id, expense_date, amount, category, avg(amount) OVER peers AS category_mean
FROM base WHERE category IS NOT NULL AND amount IS NOT NULL
WINDOW peers AS (PARTITION BY category, year)
QUALIFY cents * count(*) OVER peers > 10 * sum(cents) OVER peers"""

OUTLIER_PEELING = f"""WITH RECURSIVE {BASE}, passes(pass, total, n) AS (
    SELECT 1, sum(cents), count(cents) FROM base HAVING sum(cents) > 0
    UNION ALL
    SELECT pass + 1, sum(cents), count(cents) FROM passes JOIN base ON cents * n <= 10 * total
    GROUP BY pass, n HAVING count(cents) < n AND sum(cents) > 0)
SELECT doc_code, member_id, amount, min(pass) AS found_round, min_by(total::DOUBLE / n / 10, pass) AS threshold
FROM base JOIN passes ON cents * n > 10 * total GROUP BY ALL"""
