"""DuckDB SQL equivalents of the load queries."""

from tallyroll.queries.pages_sql import EXPENSES, EXPENSES_FROM_PAGES, ROSTER_FROM_PAGES
from tallyroll.queries.reports_sql import TOTAL

_EXPENSE = "doc_code, member_id, expense_date, amount, category"
FIRST_PER_CODE = "row_number() OVER (PARTITION BY doc_code ORDER BY run_id, member_id, page, pos) = 1"
FEED = "SELECT DISTINCT * REPLACE (coalesce(doc_code, 'None') AS doc_code) FROM expense_feed"

FINAL_MEMBERS = """listed AS (
    SELECT member_id, name, party, state, run_id AS last_run FROM member_feed
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY run_id DESC, page DESC, pos DESC) = 1
), final_members AS (
    SELECT * FROM listed UNION ALL SELECT *, NULL FROM members ANTI JOIN listed USING (member_id))"""

UNSEEN_INSERTED = f"""unseen AS (
    SELECT {_EXPENSE} FROM ({FEED}) ANTI JOIN expenses USING (doc_code)
    WHERE expense_date IS NOT NULL QUALIFY {FIRST_PER_CODE}
), final_expenses AS (SELECT {_EXPENSE} FROM expenses UNION ALL SELECT * FROM unseen)"""

_MARKS = "(SELECT member_id, max(expense_date) AS mark FROM loaded GROUP BY member_id)"


def _recursive_load_sql(candidates_sql: str) -> str:
    """Build the CTEs that compute `final_expenses` by loading `records` one run at a time.

    `candidates_sql` selects the rows eligible for insertion from `marked`. Each recursive step holds the full table
    after one more run. A null sentinel row keeps the recursion going when the table is empty.
    """
    return f"""steps AS (SELECT run_id, row_number() OVER (ORDER BY run_id) AS step FROM records GROUP BY run_id),
loaded AS (
    (SELECT 0::BIGINT AS step, {_EXPENSE}, NULL::BIGINT AS added_run FROM expenses FULL JOIN (SELECT 1) ON false)
    UNION ALL (
        WITH marked AS (
            SELECT * FROM records JOIN steps USING (run_id) LEFT JOIN {_MARKS} USING (member_id)
            WHERE step = (SELECT max(step) + 1 FROM loaded))
        SELECT step + 1, {_EXPENSE}, added_run FROM loaded WHERE step < (SELECT count(*) FROM steps)
        UNION ALL
        SELECT step, {_EXPENSE}, run_id FROM ({candidates_sql}) ANTI JOIN loaded USING (doc_code) QUALIFY {FIRST_PER_CODE})
), final_expenses AS (
    SELECT * EXCLUDE (step) FROM loaded WHERE step = (SELECT count(*) FROM steps) AND doc_code IS NOT NULL
), marks AS (
    SELECT run_id, member_id, max(expense_date) AS mark
    FROM steps JOIN final_expenses ON coalesce(added_run < run_id, true) GROUP BY ALL)"""


def incremental_load_sql(records_sql: str, lookback_days: int = 0) -> str:
    candidates_sql = f"""SELECT * FROM marked
        WHERE expense_date IS NOT NULL AND coalesce(expense_date > mark - {lookback_days}, true)"""
    return f"RECURSIVE records AS MATERIALIZED ({records_sql}), {_recursive_load_sql(candidates_sql)}"


def party_ranking(expenses: str, members: str) -> str:
    return f"""SELECT party, (row_number() OVER (ORDER BY {TOTAL} DESC, party))::INT AS position,
        {TOTAL} AS total, count(DISTINCT name) AS member_count
    FROM {expenses} JOIN {members} USING (member_id) WHERE party IS NOT NULL GROUP BY party"""


HIGH_WATER_MARKS = (
    "SELECT member_id, max(expense_date) AS last_date FROM expenses GROUP BY member_id"
)

INCREMENTAL_FILTER = f"""
SELECT DISTINCT run_id, member_id, page, pos, expense_date, amount, category, doc_code
FROM expense_feed LEFT JOIN ({HIGH_WATER_MARKS}) USING (member_id)
WHERE expense_date IS NOT NULL AND coalesce(expense_date > last_date, true)"""

MEMBER_UPSERT = f"""WITH {FINAL_MEMBERS}
SELECT f.member_id, f.name, f.party, f.state,
       CASE WHEN m.member_id IS NULL THEN 'inserted'
            WHEN (f.name, f.party, f.state) IS DISTINCT FROM (m.name, m.party, m.state) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM final_members f LEFT JOIN members m ON f.member_id = m.member_id"""

EXPENSE_INSERT_NEW = f"WITH {UNSEEN_INSERTED} SELECT * FROM unseen"

STORE_ROUNDTRIP = f"""
SELECT strftime(expense_date, '%Y-%m') AS month, count(*) AS row_count, count(m.member_id) AS matched_rows,
       count(DISTINCT category) AS category_count, {TOTAL} AS total
FROM expenses e LEFT JOIN members m ON e.member_id = m.member_id GROUP BY 1"""

ROSTER_INGEST = f"""WITH listed AS (
    SELECT member_id, name, party, state, run_id AS last_run FROM ({ROSTER_FROM_PAGES})
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY run_id DESC, chamber_id DESC, page DESC, pos DESC) = 1)
SELECT * FROM listed UNION ALL SELECT *, NULL FROM members ANTI JOIN listed USING (member_id)"""

INGEST_END_TO_END = f"""WITH {incremental_load_sql(EXPENSES_FROM_PAGES)}
SELECT *, member_id IN (SELECT member_id FROM members UNION SELECT member_id FROM ({ROSTER_FROM_PAGES})) AS has_member
FROM final_expenses"""

INGEST_REBUILD = f"""
SELECT {_EXPENSE}, run_id AS added_run, member_id IN (SELECT member_id FROM ({ROSTER_FROM_PAGES})) AS has_member
FROM ({EXPENSES_FROM_PAGES}) QUALIFY {FIRST_PER_CODE}"""

_IS_NEW = "(expense_date IS NOT NULL AND coalesce(expense_date > mark, true))"


def _strict_pages_sql(watermarked_relation: str) -> str:
    return f"""SELECT run_id, member_id, page,
        CASE WHEN bool_or(reason = 'bad_date' OR (reason = 'bad_amount' AND {_IS_NEW})) THEN 'bad_record'
             WHEN max(mark) IS NOT NULL AND NOT bool_or({_IS_NEW}) THEN 'nothing_new' END AS fault
    FROM {watermarked_relation} GROUP BY run_id, member_id, page"""


_BEFORE_ANY_FAULT = f"""SELECT * FROM marked m WHERE {_IS_NEW} AND NOT EXISTS (
    SELECT 1 FROM ({_strict_pages_sql("marked")}) p
    WHERE p.member_id = m.member_id AND p.page <= m.page AND fault IS NOT NULL)"""

INGEST_EARLY_STOP = f"""WITH RECURSIVE {EXPENSES},
records AS MATERIALIZED (SELECT * FROM expense_records), {_recursive_load_sql(_BEFORE_ANY_FAULT)}, stops AS (
    SELECT run_id, member_id, coalesce(min(page) FILTER (fault IS NOT NULL), max(page) + 1) AS stop_page,
           min_by(fault, page) FILTER (fault IS NOT NULL) AS stop_reason
    FROM ({_strict_pages_sql("records LEFT JOIN marks USING (run_id, member_id)")}) GROUP BY run_id, member_id
), added AS (SELECT added_run AS run_id, member_id, count(*) AS added_rows FROM final_expenses GROUP BY ALL)
SELECT run_id, member_id, coalesce(stop_page, 1) AS stop_page, coalesce(stop_reason, 'no_data') AS stop_reason,
       coalesce(added_rows, 0) AS added_rows
FROM (SELECT DISTINCT run_id, member_id FROM expense_pages)
LEFT JOIN stops USING (run_id, member_id) LEFT JOIN added USING (run_id, member_id)"""

INGEST_RUN_LOG = f"""WITH {incremental_load_sql(FEED)}, tallies AS (
    SELECT run_id, count(*) AS received, count(*) FILTER (expense_date IS NULL) AS missing_date,
           count(*) FILTER (expense_date <= mark) AS not_newer,
           (SELECT count(*) FROM final_expenses WHERE added_run = run_id) AS added,
           (SELECT count(*) FROM final_expenses WHERE coalesce(added_run <= run_id, true)) AS stored_rows
    FROM records LEFT JOIN marks USING (run_id, member_id) GROUP BY run_id)
SELECT run_id, received, missing_date, not_newer, received - missing_date - not_newer - added AS duplicate_code,
       added, stored_rows
FROM tallies"""

INGEST_LOOKBACK = f"""WITH {incremental_load_sql(FEED, lookback_days=30)}
SELECT e.*, coalesce(expense_date <= mark, false) AS was_late
FROM final_expenses e LEFT JOIN marks m ON m.member_id = e.member_id AND m.run_id = e.added_run
WHERE added_run IS NOT NULL"""

SUMMARY_REFRESH = f"""WITH {incremental_load_sql(FEED)}
SELECT member_id, strftime(expense_date, '%Y-%m') AS month, count(*) AS row_count, count(amount) AS amount_count,
       {TOTAL} AS total, max(added_run) AS last_run
FROM final_expenses GROUP BY 1, 2"""

COLLECT_THEN_REPORT = f"""WITH {incremental_load_sql(FEED)}, {FINAL_MEMBERS}
SELECT later.*, earlier.total AS total_before
FROM ({party_ranking("final_expenses", "final_members")}) later
LEFT JOIN ({party_ranking("expenses", "members")}) earlier USING (party)"""

DATABASE_SYNC = f"""WITH {UNSEEN_INSERTED}, {FINAL_MEMBERS}
SELECT member_id, name, party, count(*) AS row_count, {TOTAL} AS total
FROM final_expenses JOIN final_members USING (member_id) GROUP BY ALL"""

STORE_COMPACTION = f"""WITH {incremental_load_sql(FEED)}, {FINAL_MEMBERS}
SELECT {_EXPENSE}, added_run, name, party, state FROM final_expenses LEFT JOIN final_members USING (member_id)"""

APPLY_CORRECTIONS = f"""WITH latest AS (
    SELECT * FROM expense_feed WHERE expense_date IS NOT NULL AND doc_code NOT IN ('0', 'None')
    QUALIFY row_number() OVER (PARTITION BY doc_code, member_id ORDER BY run_id DESC, page DESC, pos DESC) = 1
), corrected AS (
    SELECT latest.* FROM latest JOIN expenses e USING (doc_code, member_id)
    WHERE (latest.expense_date, latest.amount, latest.category) IS DISTINCT FROM (e.expense_date, e.amount, e.category))
SELECT {_EXPENSE}, run_id AS corrected_run FROM corrected
UNION ALL SELECT {_EXPENSE}, NULL FROM expenses ANTI JOIN corrected USING (doc_code)"""
