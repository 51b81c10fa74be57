-- How the responses of each pull and endpoint turned out.
SELECT source_kind, extract_no, endpoint, count(*) AS responses, count(*) FILTER (r.good) AS good,
    count(*) FILTER (status = 200 AND NOT r.good) AS unreadable, count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (status IS NULL) AS timed_out, count(*) FILTER (status NOT IN (200, 429)) AS errors,
    count(DISTINCT [slice_no, page_no]) AS pages,
    count(DISTINCT [slice_no, page_no]) FILTER (good_tries = 0) AS lost_pages,
    count(DISTINCT [slice_no, page_no]) FILTER (good_tries > 1) AS doubled_pages,
    max(tries) AS max_responses
FROM (
    SELECT *, count(*) OVER page AS tries, count(*) FILTER (good) OVER page AS good_tries
    FROM responses WINDOW page AS (PARTITION BY source_kind, extract_no, endpoint, slice_no, page_no)
) r
GROUP BY source_kind, extract_no, endpoint
