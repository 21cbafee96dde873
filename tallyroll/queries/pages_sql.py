"""DuckDB SQL equivalents of the page parsing and audit queries."""

IS_BLANK = r"coalesce(regexp_full_match(body, '[\s\pZ\v\x85]*'), true)"


def _page_read_ctes(kind: str, table: str, source_id_col: str) -> str:
    """Build the CTEs `<kind>_states` (one row per page) and `<kind>_json` (one per record on valid, reached pages)."""
    return f"""{kind}_parsed AS (
    SELECT DISTINCT run_id, {source_id_col} AS source_id, page, status, body,
           try(IF(json_type(body, '$.dados') = 'ARRAY', json_extract(body, '$.dados[*]'), NULL)) AS records
    FROM {table}
), {kind}_classified AS (
    SELECT *, CASE WHEN status IS DISTINCT FROM 200 THEN 'http_error' WHEN {IS_BLANK} THEN 'empty_body'
                   WHEN NOT json_valid(body) THEN 'bad_json' WHEN len(records) > 0 THEN 'ok'
                   ELSE 'no_records' END AS page_state
    FROM {kind}_parsed
), {kind}_states AS (
    SELECT *, IF(page_state = 'ok', len(records), 0)::INT AS record_count,
           page::BIGINT - 1 = count(*) FILTER (page_state = 'ok' AND page >= 1) OVER (
               PARTITION BY run_id, source_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS is_reached
    FROM {kind}_classified
), {kind}_json AS (
    SELECT run_id, source_id, page, (generate_subscripts(records, 1) - 1)::INT AS pos, unnest(records) AS record
    FROM {kind}_states WHERE is_reached AND page_state = 'ok')"""


ROSTER = f"""{_page_read_ctes("roster", "roster_pages", "chamber_id")}, roster_records AS (
    SELECT *, IF(json_type(record, '$.id') LIKE '%BIGINT', TRY_CAST(record ->> '$.id' AS BIGINT), NULL) AS member_id,
           record ->> '$.nome' AS name,
           IF(json_exists(record, '$.siglaPartido'), record ->> '$.siglaPartido', 'S/P') AS party,
           IF(json_exists(record, '$.siglaUf'), record ->> '$.siglaUf', '??') AS state,
           IF(member_id IS NOT NULL AND json_exists(record, '$.nome'), NULL, 'missing_field') AS reason
    FROM roster_json)"""

EXPENSES = rf"""{_page_read_ctes("expense", "expense_pages", "member_id")}, expense_fields AS (
    SELECT *, record ->> '$.dataDocumento' AS day, record ->> '$.valorDocumento' AS value FROM expense_json
), expense_records AS (
    SELECT *, source_id AS member_id,
           IF(regexp_matches(day, '^\d\d\d\d-\d\d-\d\d') AND day >= '0001', TRY_CAST(left(day, 10) AS DATE), NULL)
               AS expense_date,
           IF(json_type(record, '$.valorDocumento') = 'DOUBLE' OR regexp_full_match(value, '-?\d+(\.\d+)?'),
              TRY_CAST(round(TRY_CAST(value AS DECIMAL(38,15)), 2) AS DECIMAL(18,2)), NULL) AS amount,
           record ->> '$.tipoDespesa' AS category, coalesce(record ->> '$.codDocumento', 'None') AS doc_code,
           CASE WHEN coalesce(day, '') = '' THEN 'missing_date' WHEN expense_date IS NULL THEN 'bad_date'
                WHEN value IS NOT NULL AND amount IS NULL THEN 'bad_amount' END AS reason
    FROM expense_fields)"""

PAGE_STATUS = f"""WITH {EXPENSES}
SELECT run_id, source_id AS member_id, page, page_state, record_count, is_reached AND page_state = 'ok' AS is_used
FROM expense_states"""

ROSTER_FROM_PAGES = f"""WITH {ROSTER}
SELECT run_id, source_id AS chamber_id, page, pos, member_id, name, party, state
FROM roster_records WHERE reason IS NULL"""

EXPENSES_FROM_PAGES = f"""WITH {EXPENSES}
SELECT run_id, member_id, page, pos, expense_date, amount, category, doc_code
FROM expense_records WHERE reason IS NULL"""

ROSTER_COUNT = f"""WITH {ROSTER}
SELECT run_id, source_id AS chamber_id, count(DISTINCT page) AS page_count,
       count(member_id) FILTER (reason IS NULL) AS member_count,
       count(DISTINCT member_id) FILTER (reason IS NULL) AS distinct_members
FROM (SELECT DISTINCT run_id, source_id FROM roster_states) LEFT JOIN roster_records USING (run_id, source_id)
GROUP BY run_id, source_id"""

COLLECTION_COVERAGE = f"""WITH {EXPENSES}, listings AS (
    SELECT run_id, source_id AS member_id, count(*) FILTER (is_reached AND page_state = 'ok') + 1 AS stop_page,
           sum(record_count) FILTER (is_reached) AS record_count,
           max(page_state) FILTER (is_reached AND page_state <> 'ok') AS stop_state
    FROM expense_states GROUP BY run_id, source_id
), expected AS (
    SELECT unnest((SELECT list(DISTINCT run_id) FROM expense_pages)) AS run_id, member_id FROM members)
SELECT run_id, member_id,
       CASE WHEN stop_page IS NULL THEN 'not_fetched' WHEN stop_state IS NULL THEN 'missing_page'
            WHEN stop_state = 'no_records' THEN 'complete' ELSE 'failed' END AS outcome,
       coalesce(stop_page, 1)::INT AS stop_page, coalesce(record_count, 0)::BIGINT AS record_count
FROM listings FULL JOIN expected USING (run_id, member_id)"""

# Exclude the payload column because it is free text.
REJECTS_WITHOUT_PAYLOAD = f"""WITH {ROSTER}, {EXPENSES}, pages AS (
    SELECT 'roster' AS source, * FROM roster_states UNION ALL SELECT 'expenses', * FROM expense_states)
SELECT source, run_id, source_id, page, -1 AS pos, page_state AS reason
FROM pages WHERE is_reached AND page_state NOT IN ('ok', 'no_records')
UNION ALL SELECT 'roster', run_id, source_id, page, pos, reason FROM roster_records WHERE reason IS NOT NULL
UNION ALL SELECT 'expenses', run_id, source_id, page, pos, reason FROM expense_records WHERE reason IS NOT NULL"""
