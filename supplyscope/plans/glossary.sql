-- glossary: registry rows by name, canonical first, with readable labels.
WITH @BASE@
SELECT CAST(ROW_NUMBER() OVER (ORDER BY metric_name, is_canonical DESC, metric_id) AS INTEGER) AS position,
       metric_id, metric_name, metric_variant, owner_team, description, is_canonical,
       array_to_string(list_transform(string_split(lower(replace(unit, '_', ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS unit_label,
       array_to_string(list_transform(string_split(lower(replace(direction, '_', ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS direction_label
FROM metric_registry
