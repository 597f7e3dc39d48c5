SELECT DISTINCT * REPLACE (
    replace(sr_type_catg, ' ', '') AS sr_type_catg,
    replace(sr_type_desc, ' ', '') AS sr_type_desc,
    replace(sub_type, ' ', '') AS sub_type
)
FROM stripped_notes
