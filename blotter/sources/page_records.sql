-- The typed records of every page, with their place among the replies.
WITH sent AS (
    SELECT reply_id, pull_id, page_no, record_no,
        object ->> 'id' AS id,
        object ->> 'case_number' AS case_number,
        object ->> 'date' AS date,
        object ->> 'block' AS block,
        object ->> 'iucr' AS iucr,
        object ->> 'primary_type' AS primary_type,
        object ->> 'description' AS description,
        object ->> 'location_description' AS location_description,
        CASE lower(object ->> 'arrest') WHEN 'true' THEN true WHEN 'false' THEN false END AS arrest,
        CASE lower(object ->> 'domestic') WHEN 'true' THEN true WHEN 'false' THEN false END
            AS domestic,
        object ->> 'beat' AS beat,
        object ->> 'district' AS district,
        object ->> 'ward' AS ward,
        object ->> 'community_area' AS community_area,
        object ->> 'fbi_code' AS fbi_code,
        object ->> 'year' AS year,
        object ->> 'updated_on' AS updated_on,
        object ->> 'latitude' AS latitude,
        object ->> 'longitude' AS longitude
    FROM {page_objects}
)
SELECT * EXCLUDE (times, numbers) FROM {typed_records}
