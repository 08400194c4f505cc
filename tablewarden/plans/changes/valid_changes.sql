-- Shared steps: each city change once, whether it is valid, and the last valid one per id.
changes AS (
    SELECT DISTINCT *,
           id IS NOT NULL AND (
               op = 'save' AND name IS NOT NULL AND district IS NOT NULL AND population IS NOT NULL
                   AND EXISTS (FROM country WHERE code = country_code)
               OR op = 'delete' AND NOT EXISTS (FROM country WHERE capital = id)) AS is_valid
    FROM city_changes
),
valid_changes AS (FROM changes WHERE is_valid),
last_changes AS (
    FROM valid_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY made_at DESC, change_id DESC) = 1
)
