"""DuckDB SQL reference queries that the tests use to verify the output of the extract jobs."""

from forwardbook.operators.sql_equivalents import FACT_MARK

IS_SUPPORTED = "coalesce(db_type IN ('mssql', 'postgres', 'mariadb'), false)"

LAST_RUN_MARKS = """
SELECT tenant_id, process_name, coalesce(max(last_run_datetime), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark,
    count(seq_no) AS runs
FROM (
    SELECT tenant_id, unnest(['fact', 'snapshot', 'recon']) AS process_name
    FROM (SELECT tenant_id FROM tenants UNION SELECT tenant_id FROM run_log)
) LEFT JOIN run_log USING (tenant_id, process_name) GROUP BY ALL"""

EXTRACT_FEEDS = f"""
WITH pending AS (
    FROM (
        SELECT 'header' AS feed, tenant_id, enquiry_no, modified_at, booking_value FROM header_feed
        UNION ALL SELECT 'country', tenant_id, enquiry_no, modified_at, booking_value FROM country_feed
        UNION ALL SELECT 'tag', tenant_id, enquiry_no, modified_at, booking_value FROM tag_feed
    ) h WHERE modified_at >= {FACT_MARK}
)
SELECT tenant_id, feed, CASE WHEN supported THEN 'success' ELSE 'failed' END AS status,
    CASE WHEN supported THEN count(modified_at) END AS row_count,
    CASE WHEN supported THEN count(DISTINCT enquiry_no) END AS bookings,
    CASE WHEN supported THEN coalesce(sum(booking_value), 0) END::DECIMAL(28, 2) AS value_checksum,
    CASE WHEN supported THEN max(modified_at) END AS last_modified_at
FROM (SELECT tenant_id, {IS_SUPPORTED} AS supported, unnest(['header', 'country', 'tag']) AS feed FROM tenants)
LEFT JOIN pending USING (tenant_id, feed) GROUP BY tenant_id, feed, supported"""

CONFORM_FEEDS = r"""
WITH placed AS (
    SELECT row_seq, tenant_id, feed, cells, CASE WHEN feed = 'header' THEN cells ELSE [] END AS header,
        CASE feed WHEN 'header' THEN 10 WHEN 'country' THEN 4 ELSE 3 END AS value_at,
        [trim(cells[1], ' '), trim(cells[value_at + 1], ' ')] AS integer_cells,
        trim(cells[value_at], ' ') AS money_cell,
        [trim(cell, ' ') FOR cell IN header[5:9]] AS date_cells
    FROM raw_feed_rows WHERE feed IN ('header', 'country', 'tag')
),
parsed AS (
    SELECT *,
        [CASE WHEN regexp_full_match(c, '-?[0-9]{1,18}') THEN TRY_CAST(c AS BIGINT) END
         FOR c IN integer_cells] AS integers,
        CASE WHEN regexp_full_match(money_cell, '-?[0-9]{1,15}(\.[0-9]{1,4})?')
             THEN round(TRY_CAST(money_cell AS DECIMAL(20, 4)), 2) END::DECIMAL(18, 2) AS money,
        [CASE WHEN regexp_full_match(c, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}( .*)?') AND c[:4] <> '0000'
              THEN TRY_CAST(c[:10] AS DATE) END FOR c IN date_cells] AS dates
    FROM placed
)
SELECT row_seq, tenant_id, feed, integers[1] AS enquiry_no, header[2] AS client_code, header[3] AS tour_type,
    header[4] AS tour_generic_code, dates[1] AS departure_date, dates[2] AS return_date, dates[3] AS enquiry_date,
    dates[4] AS converted_to_quote_date, dates[5] AS booking_date, money AS booking_value, integers[2] AS no_of_pax,
    CASE WHEN feed = 'country' THEN cells[2] END AS country_code,
    CASE WHEN feed = 'country' THEN cells[3] END AS country_name, CASE WHEN feed = 'tag' THEN cells[2] END AS tag_name,
    (len([c FOR c IN list_concat(integer_cells, [money_cell], date_cells) IF c <> ''])
        - list_count(integers) - (money IS NOT NULL)::INT - coalesce(list_count(dates), 0))::INT AS bad_cells
FROM parsed"""

RECON_MODE_EXTRACT = f"""
WITH asked AS (
    SELECT tenant_id, {IS_SUPPORTED} AS supported, mark, unnest(['header', 'country', 'tag']) AS feed,
        CASE process_name WHEN 'fact' THEN 'daily' ELSE 'recon' END AS mode
    FROM tenants JOIN ({LAST_RUN_MARKS}) USING (tenant_id) WHERE process_name <> 'snapshot'
), sent AS (
    SELECT *, bool_or(flagged) OVER (PARTITION BY tenant_id, enquiry_no, modified_at) AS withheld
    FROM (
        SELECT 'header' AS feed, tenant_id, enquiry_no, modified_at, booking_value, children_only IS true AS flagged
        FROM header_feed
        UNION ALL SELECT 'country', tenant_id, enquiry_no, modified_at, booking_value, false FROM country_feed
        UNION ALL SELECT 'tag', tenant_id, enquiry_no, modified_at, booking_value, false FROM tag_feed
    )
)
SELECT a.tenant_id, mode, a.feed, CASE WHEN supported THEN 'success' ELSE 'failed' END AS status,
    CASE WHEN supported THEN count(modified_at) END AS row_count,
    CASE WHEN supported THEN count(DISTINCT enquiry_no) END AS bookings,
    CASE WHEN supported THEN coalesce(sum(booking_value), 0) END::DECIMAL(28, 2) AS value_checksum
FROM asked a LEFT JOIN sent s
    ON a.tenant_id = s.tenant_id AND a.feed = s.feed AND modified_at >= mark AND (mode = 'recon' OR NOT withheld)
GROUP BY a.tenant_id, mode, a.feed, supported"""
