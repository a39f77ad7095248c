SELECT * FROM (
    SELECT id, case_number, unnest([
        if(year <> strftime(date, '%Y'), 'year_vs_date', NULL),
        if(updated_on < date, 'updated_before_date', NULL),
        if(r.primary_type <> o.primary_type, 'type_vs_code', NULL),
        if(r.description <> o.description, 'description_vs_code', NULL),
        if(r.district <> b.district, 'district_vs_beat', NULL),
        if((latitude IS NULL) <> (longitude IS NULL), 'half_coordinates', NULL)
    ]) AS rule
    FROM incident_raw AS r
    LEFT JOIN offense_codes AS o USING (iucr) LEFT JOIN police_beats AS b USING (beat)
)
WHERE rule IS NOT NULL
