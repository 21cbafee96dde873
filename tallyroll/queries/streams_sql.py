"""DuckDB SQL equivalents of the streaming queries, computed as a single batch over all runs."""

from tallyroll.queries import loads_sql
from tallyroll.queries.loads_sql import (
    FEED,
    FINAL_MEMBERS,
    FIRST_PER_CODE,
    UNSEEN_INSERTED,
)
from tallyroll.queries.pages_sql import EXPENSES_FROM_PAGES, IS_BLANK
from tallyroll.queries.reports_sql import BASE, CENTS, TOTAL

STREAMING_INGEST = f"""WITH {loads_sql.incremental_load_sql(EXPENSES_FROM_PAGES)}
SELECT member_id, count(*) AS row_count, {TOTAL} AS total, max(expense_date) AS last_date
FROM final_expenses GROUP BY member_id"""

STREAM_MEMBER_UPSERT = f"WITH {FINAL_MEMBERS} SELECT * FROM final_members"

STREAM_MONTHLY_TREND = f"""WITH {UNSEEN_INSERTED}
SELECT strftime(expense_date, '%Y-%m') AS month, name || ' (' || party || ')' AS member_label,
       count(*) AS row_count, {TOTAL} AS total
FROM final_expenses JOIN members USING (member_id) WHERE name || party IS NOT NULL GROUP BY 1, 2"""

STREAM_PARTY_RANKING = f"""WITH {UNSEEN_INSERTED}, {FINAL_MEMBERS}
{loads_sql.party_ranking("final_expenses", "final_members")}"""

STREAM_MEMBER_FRESHNESS = f"""
SELECT member_id, max(fetched_at) AS last_fetched_at, max(expense_date) AS last_seen_date, last_date AS stored_date,
       (max(expense_date) - last_date)::INT AS days_ahead
FROM expense_feed LEFT JOIN ({loads_sql.HIGH_WATER_MARKS}) USING (member_id) GROUP BY member_id, last_date"""

STREAM_OUTLIER_ALERTS = f"""WITH {BASE}
SELECT doc_code, member_id, expense_date, amount, category, run_id, name,
       (SELECT 10 * avg(amount) FROM base) AS threshold
FROM ({FEED}) LEFT JOIN members USING (member_id) ANTI JOIN expenses USING (doc_code)
WHERE expense_date IS NOT NULL AND {CENTS} * (SELECT count(cents) FROM base) > (SELECT 10 * sum(cents) FROM base)
QUALIFY {FIRST_PER_CODE}"""

STREAM_FETCH_HEALTH = f"""
SELECT to_timestamp(floor(epoch(fetched_at) / 600) * 600) AS window_start, count(*) AS page_count,
       count(*) FILTER (status IS DISTINCT FROM 200) AS failed_count, count(*) FILTER (status = 429) AS throttled_count,
       count(*) FILTER (status = 200 AND {IS_BLANK}) AS blank_count
FROM (SELECT DISTINCT * FROM expense_pages) GROUP BY 1"""
