"""DuckDB SQL equivalents of the report request queries, evaluated per request."""

from tallyroll.queries.reports_sql import BASE, FIGURES, TOTAL, pie_slices_sql

_COVERS = (
    "month >= coalesce(start_month, month) AND month <= coalesce(end_month, month)"
)

_PERIODS = f"""{BASE}, monthly AS (
    SELECT month, name, party, sum(amount) AS amount, sum(cents) AS cents, count(amount) AS n FROM base GROUP BY ALL
), period AS (
    SELECT request_id, monthly.* FROM report_requests JOIN monthly ON {_COVERS})"""

SELECTIONS = f"""{_PERIODS}, means AS (
    SELECT request_id, sum(cents) AS period_cents, sum(n) AS n FROM period GROUP BY request_id
), selection AS (
    SELECT *, cents * n > 10 * period_cents AS is_outlier, period_cents::DOUBLE / n / 10 AS threshold
    FROM (SELECT *, unnest(list_distinct(member_labels)) AS member_label FROM report_requests)
    JOIN base USING (member_label) JOIN means USING (request_id)
    WHERE {_COVERS} AND (parties IS NULL OR list_contains(parties, party)))"""

PARTY_OPTIONS = f"""WITH {_PERIODS}
SELECT request_id, party, (row_number() OVER (PARTITION BY request_id ORDER BY party))::INT AS position
FROM period WHERE party IS NOT NULL GROUP BY request_id, party"""

EXPENSE_LISTING = f"""WITH {SELECTIONS}
SELECT request_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY expense_date DESC, name, party, amount NULLS LAST, category NULLS LAST) AS position,
       expense_date, name, party, amount, category
FROM selection"""

OUTLIER_EXPENSES = f"""WITH {SELECTIONS}
SELECT request_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY amount DESC, expense_date, name, category NULLS LAST) AS position,
       expense_date, name, amount, category
FROM selection WHERE is_outlier"""

OUTLIER_COUNT = f"""WITH {SELECTIONS}
SELECT request_id, count(doc_code) AS outlier_count, count(doc_code) > 0 AS has_outliers
FROM report_requests LEFT JOIN (SELECT request_id, doc_code FROM selection WHERE is_outlier) USING (request_id)
GROUP BY request_id"""

REQUEST_CATEGORY_BREAKDOWN = (
    f"WITH {SELECTIONS} {pie_slices_sql('selection', 'request_id, member_label')}"
)

REQUEST_MONTHLY_TREND = f"""WITH {SELECTIONS}
SELECT request_id, month, member_label, count(*) AS row_count, {TOTAL} AS total FROM selection GROUP BY ALL"""

DRILLDOWN_REPORT = f"""WITH {SELECTIONS}
SELECT request_id, member_label, count(*) AS expense_count, count(DISTINCT month) AS month_count, {TOTAL} AS total,
       max(threshold) AS threshold, count(*) FILTER (is_outlier) AS outlier_count
FROM selection GROUP BY request_id, member_label"""

OVERVIEW_REPORT = f"""WITH {_PERIODS}, sections AS (
    SELECT request_id, 'overall' AS section, NULL::VARCHAR AS party, NULL::VARCHAR AS spender, {FIGURES}
    FROM report_requests LEFT JOIN period USING (request_id) GROUP BY request_id
    UNION ALL
    SELECT request_id, 'party', party, NULL, {FIGURES} FROM period WHERE party IS NOT NULL GROUP BY request_id, party
    UNION ALL
    SELECT request_id, 'top', party, name, {FIGURES}
    FROM period WHERE party IS NOT NULL AND name IS NOT NULL GROUP BY request_id, party, name)
SELECT request_id, section,
       (row_number() OVER (PARTITION BY request_id, section ORDER BY total DESC, spender, party))::INT AS position,
       party, spender AS name, total, member_count,
       IF(section = 'overall', coalesce(avg_per_member, 0), avg_per_member) AS avg_per_member
FROM sections QUALIFY section <> 'top' OR position <= 3"""


def _format_currency_sql(cents: str, count: str = "1") -> str:
    """Build a SQL expression that formats `cents / count` as currency, rounded half-even to the nearest cent."""
    quotient = f"(abs({cents}) // nullif({count}, 0))"
    remainder = f"(abs({cents}) % nullif({count}, 0))"
    rounded = f"({quotient} + (2 * {remainder} > {count} OR (2 * {remainder} = {count} AND {quotient} % 2 = 1))::INT)"
    grouped_digits = rf"ltrim(reverse(regexp_replace(reverse(({rounded} // 100)::VARCHAR), '(...)', '\1,', 'g')), ',')"
    sign = f"IF({cents} < 0 AND {rounded} > 0, '-', '')"
    return f"'R$ ' || {sign} || {grouped_digits} || '.' || lpad(({rounded} % 100)::VARCHAR, 2, '0')"


READER_REPORT = f"""WITH {_PERIODS}, overall AS (
    SELECT request_id, coalesce(sum(cents), 0) AS cents, count(DISTINCT name) AS names,
           IF(len(any_value(member_labels)) > 0, sum(n), 0) AS n
    FROM report_requests LEFT JOIN period USING (request_id) GROUP BY request_id
), leaders AS (
    SELECT request_id, list(cents ORDER BY cents DESC) AS top
    FROM (SELECT request_id, coalesce(sum(cents), 0) AS cents FROM period
          WHERE name IS NOT NULL AND party IS NOT NULL GROUP BY request_id, name, party)
    GROUP BY request_id)
SELECT request_id, {_format_currency_sql("cents")} AS total_text,
       coalesce({_format_currency_sql("cents", "names")}, 'R$ 0.00') AS average_text,
       {_format_currency_sql("top[1]")} AS first_text, {_format_currency_sql("top[2]")} AS second_text, {_format_currency_sql("top[3]")} AS third_text,
       {_format_currency_sql("cents", "n")} AS mean_text, {_format_currency_sql("10 * cents", "n")} AS threshold_text
FROM overall LEFT JOIN leaders USING (request_id)"""
