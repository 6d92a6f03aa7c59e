-- Header names split at every comma, with the normalised name and whether it is an admission column.
SELECT upload_id, CAST(generate_subscripts(names, 1) AS INTEGER) AS position, unnest(names) AS raw_name,
       lower(replace(unnest(names), ' ', '_')) AS column_name,
       list_contains(['name','age','gender','blood_type','medical_condition','date_of_admission','doctor','hospital',
                      'insurance_provider','billing_amount','room_number','admission_type','discharge_date','medication',
                      'test_results','hospital_latitude','hospital_longitude'], lower(replace(unnest(names), ' ', '_'))) AS known
FROM (SELECT upload_id, string_split(header_line, ',') AS names FROM upload_batches)
