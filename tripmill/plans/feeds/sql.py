"""DuckDB SQL equivalents of the feed queries."""

_PAGES_CTE = """
answered AS (
    SELECT DISTINCT ON (pull_id, page_no) pull_id, page_no,
           if(json_valid(payload), payload, NULL) AS body
    FROM trip_api_pages WHERE http_status = 200 ORDER BY pull_id, page_no, response_id DESC),
pages AS (
    SELECT *, if(json_type(body) = 'ARRAY', json_array_length(body)::BIGINT, NULL) AS size
    FROM answered),
pages_read AS (
    FROM pages WHERE page_no >= 1 AND size > 0
    QUALIFY page_no = row_number() OVER (PARTITION BY pull_id ORDER BY page_no))"""


def _timestamp_field_sql(name: str) -> str:
    return f"try_strptime(trip ->> '{name}', '%Y-%m-%d %H:%M:%S') AS {name.lower()}"


def _numeric_fields_sql(*names: str) -> str:
    casts = {name.lower(): f"TRY_CAST(trip ->> '{name}' AS DOUBLE)" for name in names}
    return ", ".join(
        f"if(isfinite({expr}), {expr}, NULL) AS {col}" for col, expr in casts.items()
    )


FEED_TRIPS = f"""
WITH {_PAGES_CTE},
elements AS (
    SELECT pull_id, page_no, unnest(range(size))::INT AS list_idx,
           unnest(json_extract(body, '$[*]')) AS trip FROM pages_read)
SELECT * REPLACE (if(passenger_count % 1 = 0, passenger_count, NULL)::BIGINT AS passenger_count)
FROM (SELECT pull_id, page_no, list_idx, trip ->> 'vendor_name' AS vendor_name,
             trip ->> 'Payment_Type' AS payment_type,
             {_timestamp_field_sql("Trip_Pickup_DateTime")}, {_timestamp_field_sql("Trip_Dropoff_DateTime")},
             {_numeric_fields_sql("Passenger_Count", "Trip_Distance", "Fare_Amt", "surcharge")},
             {_numeric_fields_sql("Tip_Amt", "Tolls_Amt", "Total_Amt")}
      FROM elements)"""

PULL_AUDIT = f"""
WITH {_PAGES_CTE},
pulls AS (
    SELECT pull_id, count(*) FILTER (http_status <> 200) AS failed_responses
    FROM trip_api_pages GROUP BY 1),
progress AS (
    SELECT pull_id, failed_responses, count(size) AS pages_read,
           coalesce(sum(size), 0)::BIGINT AS trips
    FROM pulls LEFT JOIN pages_read USING (pull_id) GROUP BY 1, 2)
SELECT progress.*,
       CASE WHEN stop.page_no IS NULL THEN 'missing' WHEN stop.size = 0 THEN 'empty'
            ELSE 'malformed' END AS stop_reason,
       (SELECT count(*) FROM pages WHERE pages.pull_id = progress.pull_id
                                     AND pages.page_no > progress.pages_read + 1) AS ignored_pages
FROM progress LEFT JOIN pages stop
ON stop.pull_id = progress.pull_id AND stop.page_no = progress.pages_read + 1"""

PAYMENT_SUMMARY = f"""
SELECT coalesce(nullif(lower(trim(payment_type, ' ')), ''), 'unknown') AS payment_method,
       count(*) AS trips, count(*) / sum(count(*)) OVER () AS trip_share,
       sum(tip_amt::DECIMAL(28,2))::DECIMAL(28,2) AS total_tips,
       min(trip_pickup_datetime) AS first_pickup, max(trip_pickup_datetime) AS last_pickup
FROM ({FEED_TRIPS}) GROUP BY 1"""

_BOOKS_CTE = """
objects AS (
    FROM (SELECT response_id, fetched_at, if(json_valid(payload), payload, NULL) AS body
          FROM book_responses) WHERE json_type(body) = 'OBJECT'),
members AS (
    SELECT response_id, fetched_at, member.key AS bib_key, member.value AS book, member.type
    FROM objects, json_each(body) member
    QUALIFY row_number() OVER (PARTITION BY response_id, member.key ORDER BY member.id DESC) = 1),
books AS (
    SELECT *, json_type(book, '$.number_of_pages') AS pages_type,
           if(pages_type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), book ->> 'number_of_pages',
              NULL)::DOUBLE AS pages
    FROM members WHERE type = 'OBJECT')"""

BOOKS = f"""
WITH {_BOOKS_CTE}
SELECT response_id || '/' || bib_key AS row_id, response_id, bib_key, book ->> 'key' AS book_key,
       book ->> 'title' AS title, book ->> 'subtitle' AS subtitle,
       book ->> 'publish_date' AS publish_date, book ->> 'notes' AS notes,
       if(pages % 1 = 0, pages, NULL)::BIGINT AS number_of_pages,
       if(pages_type = 'VARCHAR', book ->> 'number_of_pages', NULL) AS number_of_pages__v_text,
       book ->> '$.cover.small' AS cover__small, book ->> '$.cover.large' AS cover__large
FROM books"""

BOOK_LIST_ELEMENTS = f"""
WITH {_BOOKS_CTE},
lists AS (
    SELECT 'books__' || replace(list_path, '.', '__') AS child_table, response_id, bib_key,
           json_extract(json_extract(book, '$.' || list_path), '$[*]') AS items
    FROM books, unnest(['authors', 'publishers', 'subjects', 'identifiers.isbn_13',
                        'identifiers.shelf_code']) paths(list_path))
SELECT * EXCLUDE (item), item ->> 'name' AS name, item ->> 'url' AS url,
       if(json_type(item) = 'OBJECT', NULL, item ->> '$') AS value
FROM (SELECT * EXCLUDE (items), unnest(range(len(items)))::INT AS list_idx, unnest(items) AS item
      FROM lists)"""

SUBJECT_SUMMARY = f"""
WITH {_BOOKS_CTE},
latest AS (
    SELECT DISTINCT ON (bib_key) * FROM books ORDER BY bib_key, fetched_at DESC, response_id DESC),
subjects AS (
    SELECT DISTINCT bib_key, pages,
           lower(trim(unnest(book ->> '$.subjects[*].name'), ' ')) AS subject FROM latest),
credits AS (SELECT bib_key, unnest(book ->> '$.authors[*].url') AS url FROM latest)
FROM (SELECT subject, count(*) AS books, avg(pages) AS avg_pages
      FROM subjects WHERE subject <> '' GROUP BY 1)
JOIN (SELECT subject, count(DISTINCT url) AS authors
      FROM subjects LEFT JOIN credits USING (bib_key) GROUP BY 1) USING (subject)"""

DISCOVERED_COLUMNS = f"""
WITH RECURSIVE {_BOOKS_CTE},
nodes(table_name, column_name, node, kind) AS (
    SELECT 'books', NULL::VARCHAR, book, 'OBJECT' FROM books
    UNION ALL
    SELECT if(kind = 'ARRAY', table_name || '__' || coalesce(column_name, 'value'), table_name),
           if(kind = 'ARRAY', NULL, concat_ws('__', column_name, child.key)),
           child.value, child.type
    FROM (FROM nodes WHERE kind IN ('ARRAY', 'OBJECT')), json_each(node) child)
SELECT table_name, coalesce(column_name, 'value') AS column_name,
       CASE kind WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END
           AS value_kind, table_rows, count(*) AS value_count
FROM nodes JOIN (SELECT table_name, count(*) AS table_rows FROM nodes WHERE column_name IS NULL
                 GROUP BY 1) USING (table_name)
WHERE kind NOT IN ('ARRAY', 'OBJECT', 'NULL') GROUP BY 1, 2, 3, 4"""
