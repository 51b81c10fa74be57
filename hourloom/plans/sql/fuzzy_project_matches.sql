-- The closest lookup key to each unlinked project name, found by comparing it with every key.
-- DuckDB measures edits in bytes, so each pair is first respelled with one byte per code point.
WITH names AS (
    SELECT project_name, count(*) AS entries,
        string_split(regexp_replace(lower(project_name), padding, '', 'g'), '') AS letters
    FROM linked_facts, constants WHERE project_name <> '' AND plan_project_id IS NULL GROUP BY ALL
),
distances AS (
    SELECT project_name, lookup_key, plan_id, string_split(lower(lookup_key), '') AS key_letters,
        list_sort(list_distinct(letters || key_letters)) AS alphabet,
        levenshtein(
            array_to_string([if(c = '', '', chr(list_position(alphabet, c))) FOR c IN letters], ''),
            array_to_string([chr(list_position(alphabet, c)) FOR c IN key_letters], '')) AS distance
    FROM names, project_lookup
)
SELECT n.project_name, entries, lookup_key AS suggested_name, plan_id AS plan_project_id, distance
FROM names n LEFT JOIN distances d ON d.project_name = n.project_name AND distance <= 2
QUALIFY row_number() OVER (PARTITION BY n.project_name ORDER BY distance, lookup_key) = 1
