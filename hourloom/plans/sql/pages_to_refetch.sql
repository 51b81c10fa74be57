-- The gaps in each slice's page numbers, up to its first short page.
WITH present AS (
    SELECT extract_no, slice_no, page_no, record_count < page_size AS short
    FROM parsed_responses WHERE source_kind = 'tracker' AND good AND page_no >= 1
    QUALIFY seq = min(seq) OVER (PARTITION BY extract_no, slice_no, page_no)
    UNION SELECT extract_no, slice_no, 0, false FROM report_pages
)
SELECT extract_no, slice_no, page_no + 1 AS from_page, lead(page_no) OVER slice - 1 AS to_page
FROM present WINDOW slice AS (PARTITION BY extract_no, slice_no ORDER BY page_no)
QUALIFY NOT bool_or(short) OVER slice AND to_page IS DISTINCT FROM page_no
