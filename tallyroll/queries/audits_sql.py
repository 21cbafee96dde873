"""DuckDB SQL reference implementations of the audits."""

from tallyroll.queries.audits import GRACE_PERIODS
from tallyroll.queries.loads_sql import (
    FEED,
    FIRST_PER_CODE,
    UNSEEN_INSERTED,
    incremental_load_sql,
)
from tallyroll.queries.reports_sql import BASE, TOTAL

LATE_EXPENSE_AUDIT = f"""WITH {incremental_load_sql(FEED)}
SELECT doc_code, member_id, expense_date, amount, run_id AS first_run, (mark - expense_date)::INT AS days_behind
FROM records LEFT JOIN marks USING (run_id, member_id) ANTI JOIN final_expenses USING (doc_code)
WHERE expense_date IS NOT NULL QUALIFY {FIRST_PER_CODE}"""

LOOKBACK_ADVICE = " UNION ALL ".join(f"""(WITH {incremental_load_sql(FEED, days)}
    SELECT {days} AS lookback_days, count(*) AS admitted_count, {TOTAL} AS admitted_total,
           (SELECT count(DISTINCT doc_code) FROM records ANTI JOIN final_expenses USING (doc_code)
            WHERE expense_date IS NOT NULL) AS lost_count
    FROM final_expenses WHERE added_run IS NOT NULL)""" for days in GRACE_PERIODS)

IGNORED_CORRECTIONS = """
SELECT doc_code, member_id, run_id, e.amount AS stored_amount, f.amount AS sent_amount,
       coalesce(f.amount, 0)::DECIMAL(38,2) - coalesce(e.amount, 0) AS difference
FROM expenses e JOIN expense_feed f USING (doc_code, member_id)
WHERE f.expense_date IS NOT NULL AND doc_code NOT IN ('0', 'None')
QUALIFY row_number() OVER (PARTITION BY doc_code ORDER BY run_id DESC, page DESC, pos DESC) = 1
    AND e.amount IS DISTINCT FROM f.amount"""

REQUEST_LABEL_AUDIT = f"""WITH {BASE}, wishes AS (
    SELECT *, unnest(list_distinct(member_labels)) AS label FROM report_requests
), matches AS (
    SELECT *, parties IS NULL OR list_contains(parties, party) AS is_chosen
    FROM wishes LEFT JOIN members ON label = name || ' (' || party || ')')
SELECT request_id, label AS member_label,
       CASE WHEN count(m.member_id) = 0 THEN 'unknown_label' WHEN NOT bool_or(is_chosen) THEN 'outside_parties'
            WHEN count(doc_code) FILTER (is_chosen) = 0 THEN 'nothing_in_period' ELSE 'shown' END AS outcome
FROM matches m LEFT JOIN base b
  ON m.member_id = b.member_id AND month >= coalesce(start_month, month) AND month <= coalesce(end_month, month)
GROUP BY request_id, label"""

CODE_CONFLICTS = f"""WITH versions AS (
    SELECT doc_code, member_id, expense_date, amount, category FROM expenses
    UNION SELECT doc_code, member_id, expense_date, amount, category FROM ({FEED}) WHERE expense_date IS NOT NULL)
SELECT doc_code, count(*) AS version_count, count(DISTINCT member_id) AS member_count,
       doc_code IN (SELECT doc_code FROM expenses) AS is_stored, min(amount) AS min_amount, max(amount) AS max_amount
FROM versions GROUP BY doc_code HAVING count(*) > 1"""

CONTESTED_CODE_GROUPS = """WITH RECURSIVE claims AS (
    SELECT * FROM (SELECT member_id, doc_code FROM expenses UNION SELECT member_id, doc_code FROM expense_feed)
    WHERE doc_code NOT IN ('0', 'None')
), links AS MATERIALIZED (
    SELECT DISTINCT a.member_id AS one, b.member_id AS other
    FROM claims a JOIN claims b ON a.doc_code = b.doc_code AND a.member_id <> b.member_id
), reached(member_id, origin) AS (
    SELECT one, one FROM links GROUP BY one HAVING one < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links ON one = member_id WHERE origin < other)
SELECT member_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY member_id"""

REPEATED_CLAIMS = """
SELECT min(doc_code) AS first_code, member_id, expense_date, amount, category, count(*) AS claim_count,
       (sum(amount) - amount)::DECIMAL(38,2) AS excess
FROM expenses WHERE amount > 0 GROUP BY member_id, expense_date, amount, category HAVING count(*) > 1"""

_ROSTERS = """rosters AS (
    SELECT member_id, name, party, state, run_id FROM member_feed
    QUALIFY row_number() OVER (PARTITION BY member_id, run_id ORDER BY page DESC, pos DESC) = 1)"""

MEMBER_HISTORY = f"""WITH {_ROSTERS}, changes AS (
    SELECT * FROM (SELECT * FROM rosters UNION ALL SELECT *, NULL FROM members)
    WINDOW seen AS (PARTITION BY member_id ORDER BY run_id NULLS FIRST)
    QUALIFY row_number() OVER seen = 1 OR [name, party, state] IS DISTINCT FROM lag([name, party, state]) OVER seen)
SELECT member_id, (row_number() OVER seen)::INT AS version, name, party, state,
       run_id AS from_run, lead(run_id) OVER seen AS to_run
FROM changes WINDOW seen AS (PARTITION BY member_id ORDER BY run_id NULLS FIRST)"""

ROSTER_CHANGES = f"""WITH {_ROSTERS}, pairs AS (
    SELECT lag(run_id) OVER (ORDER BY run_id) AS earlier, run_id AS later FROM rosters GROUP BY run_id
    QUALIFY earlier IS NOT NULL
), earlier_side AS (
    SELECT later AS run_id, member_id, party AS old_party, true AS was_listed
    FROM rosters JOIN pairs ON rosters.run_id = earlier
), later_side AS (
    SELECT run_id, member_id, party AS new_party, true AS is_listed FROM rosters JOIN pairs ON run_id = later)
SELECT run_id, member_id,
       CASE WHEN was_listed IS NULL THEN 'joined' WHEN is_listed IS NULL THEN 'left' ELSE 'switched' END AS change,
       old_party, new_party
FROM earlier_side FULL JOIN later_side USING (run_id, member_id)
WHERE was_listed IS NULL OR is_listed IS NULL OR old_party IS DISTINCT FROM new_party"""

NAMESAKE_AUDIT = f"""
SELECT member_id, name, party, count(*) OVER (PARTITION BY name) AS same_name,
       count(*) OVER (PARTITION BY name, party) AS same_name_party, {TOTAL} AS total
FROM members LEFT JOIN expenses USING (member_id) WHERE name IS NOT NULL GROUP BY member_id, name, party
QUALIFY same_name > 1"""

PARTY_AT_EXPENSE_DATE = f"""WITH {UNSEEN_INSERTED}, seats AS (
    SELECT member_id, [party] AS seat, (fetched_at AT TIME ZONE 'UTC')::DATE AS day,
           row_number() OVER (ORDER BY fetched_at, run_id, page, pos) AS recency
    FROM member_feed
    UNION ALL SELECT member_id, [party], DATE '-infinity', 0 FROM members
), attributed AS (
    SELECT amount, (max_by(seat, recency) FILTER (day <= expense_date))[1] AS party_then,
           max_by(seat, recency)[1] AS party_now
    FROM final_expenses JOIN seats USING (member_id) GROUP BY doc_code, amount)
SELECT party, coalesce(total_then, 0) AS total_then, coalesce(total_now, 0) AS total_now
FROM (SELECT party_then AS party, {TOTAL} AS total_then FROM attributed GROUP BY 1)
FULL JOIN (SELECT party_now AS party, {TOTAL} AS total_now FROM attributed GROUP BY 1) USING (party)
WHERE party IS NOT NULL"""

STORE_INTEGRITY = """WITH future AS (SELECT * FROM expenses WHERE expense_date > DATE '2025-01-01')
SELECT 'orphan_expense' AS finding, count(*) AS row_count FROM expenses ANTI JOIN members USING (member_id)
UNION ALL SELECT 'unlabelled_expense', count(*) FROM expenses JOIN members USING (member_id) WHERE name || party IS NULL
UNION ALL SELECT 'null_amount', count(*) FROM expenses WHERE amount IS NULL
UNION ALL SELECT 'null_category', count(*) FROM expenses WHERE category IS NULL
UNION ALL SELECT 'future_date', count(*) FROM future
UNION ALL SELECT 'idle_member', count(*) FROM members ANTI JOIN expenses USING (member_id)
UNION ALL SELECT 'blocked_member', count(*) FROM members SEMI JOIN future USING (member_id)"""
