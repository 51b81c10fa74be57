-- The landed projects in plain column types.
SELECT seq, id::VARCHAR AS id, try_cast(trunc(budget) AS BIGINT) AS budget, isArchived::VARCHAR AS isArchived,
    CASE WHEN regexp_full_match(costCentre, ' *[+-]?[0-9]+ *') THEN try_cast(costCentre AS BIGINT) END AS costCentre,
    CASE WHEN regexp_full_match(externalRefs[1], ' *[+-]?[0-9]+ *')
        THEN try_cast(externalRefs[1] AS BIGINT) END AS externalRefs,
    CASE WHEN tags[1] IS NOT NULL THEN to_json(tags[1])::VARCHAR END AS tags,
    CASE WHEN customFields IS NOT NULL THEN to_json(customFields)::VARCHAR END AS customFields,
    make_timestamp(epoch_us(updatedAt))::DATE AS updatedAt
FROM projects
