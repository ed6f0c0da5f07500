-- Typed root attributes of every stored entity document.
SELECT
    ce_id,
    id_340b,
    data::JSON ->> '$.name' AS entity_name,
    data::JSON ->> '$.entityType' AS entity_type,
    data::JSON ->> '$.subName' AS sub_name,
    CAST(data::JSON ->> '$.participating' AS BOOLEAN) AS is_participating,
    CAST(data::JSON ->> '$.participatingStartDate' AS TIMESTAMP) AS participating_start_date,
    data::JSON ->> '$.grantNumber' AS grant_number,
    data::JSON ->> '$.medicaidNumber' AS medicaid_number,
    CAST(data::JSON ->> '$.certifiedDecertifiedDate' AS TIMESTAMP) AS certified_date,
    CAST(data::JSON ->> '$.terminationDate' AS TIMESTAMP) AS termination_date,
    data::JSON ->> '$.terminationReason' AS termination_reason,
    data::JSON ->> '$.state' AS primary_state,
    _loaded_at AS loaded_at,
    CAST(data::JSON ->> '$.editDate' AS TIMESTAMP) AS source_edited_at
FROM raw_entities
