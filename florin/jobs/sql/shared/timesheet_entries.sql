-- Timesheet entries with the exact seconds of their duration and their category flags.
WITH entries AS (
    SELECT *,
        CASE duur_type
            WHEN 'timedelta' THEN CASE WHEN regexp_matches(t, '^(?:([0-9]+) days? )?([0-9]+):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)$') THEN (coalesce(CAST(nullif(regexp_extract(t, '^(?:([0-9]+) days? )?([0-9]+):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)$', 1), '') AS DECIMAL(38,6)), 0) * 86400 + CAST(nullif(regexp_extract(t, '^(?:([0-9]+) days? )?([0-9]+):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)$', 2), '') AS DECIMAL(38,6)) * 3600 + CAST(nullif(regexp_extract(t, '^(?:([0-9]+) days? )?([0-9]+):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)$', 3), '') AS DECIMAL(38,6)) * 60 + CAST(nullif(regexp_extract(t, '^(?:([0-9]+) days? )?([0-9]+):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)$', 4), '') AS DECIMAL(38,6))) END
            WHEN 'time' THEN CASE WHEN regexp_matches(t, '^(?:([0-9]+) days? )?([0-9]+):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)$') AND NOT contains(t, 'day') THEN (CAST(nullif(regexp_extract(t, '^(?:([0-9]+) days? )?([0-9]+):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)$', 2), '') AS DECIMAL(38,6)) * 3600 + CAST(nullif(regexp_extract(t, '^(?:([0-9]+) days? )?([0-9]+):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)$', 3), '') AS DECIMAL(38,6)) * 60 + CAST(nullif(regexp_extract(t, '^(?:([0-9]+) days? )?([0-9]+):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)$', 4), '') AS DECIMAL(38,6))) END
            WHEN 'datetime' THEN CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)$') THEN ((CAST(nullif(regexp_extract(t, '^[0-9]{4}-[0-9]{2}-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)$', 1), '') AS DECIMAL(38,6)) - 1) * 86400 + CAST(nullif(regexp_extract(t, '^[0-9]{4}-[0-9]{2}-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)$', 2), '') AS DECIMAL(38,6)) * 3600 + CAST(nullif(regexp_extract(t, '^[0-9]{4}-[0-9]{2}-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)$', 3), '') AS DECIMAL(38,6)) * 60 + CAST(nullif(regexp_extract(t, '^[0-9]{4}-[0-9]{2}-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)$', 4), '') AS DECIMAL(38,6))) END
            WHEN 'text' THEN CASE WHEN regexp_matches(t, '^(?:([0-9]+) days? )?([0-9]+):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)$') THEN (coalesce(CAST(nullif(regexp_extract(t, '^(?:([0-9]+) days? )?([0-9]+):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)$', 1), '') AS DECIMAL(38,6)), 0) * 86400 + CAST(nullif(regexp_extract(t, '^(?:([0-9]+) days? )?([0-9]+):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)$', 2), '') AS DECIMAL(38,6)) * 3600 + CAST(nullif(regexp_extract(t, '^(?:([0-9]+) days? )?([0-9]+):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)$', 3), '') AS DECIMAL(38,6)) * 60 + CAST(nullif(regexp_extract(t, '^(?:([0-9]+) days? )?([0-9]+):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)$', 4), '') AS DECIMAL(38,6)))
                                  WHEN regexp_matches(t, '(?i)^(?:[0-9]+(?:\.[0-9]+)?\s*[dhms]\s*)+$') THEN list_sum(list_transform(regexp_extract_all(t, '(?i)([0-9]+(?:\.[0-9]+)?)\s*([dhms])', 0), lambda p: CAST(regexp_extract(p, '([0-9]+(?:\.[0-9]+)?)', 1) AS DECIMAL(38,6)) * CASE lower(regexp_extract(p, '([dhmsDHMS])\s*$', 1)) WHEN 'd' THEN 86400 WHEN 'h' THEN 3600 WHEN 'm' THEN 60 ELSE 1 END)) END
        END AS seconds,
        coalesce(contains(lower(taak), 'ziek'), false) AS sick,
        coalesce(contains(lower(taak), 'verlof'), false) AS leave,
        coalesce(contains(lower(taak), 'overuren') OR contains(lower(taak), 'overwerk'), false) AS overtime
    FROM (SELECT *, regexp_replace(duur, '^[\t\n\x0b\f\r\x{85}\p{Z}]+|[\t\n\x0b\f\r\x{85}\p{Z}]+$', '', 'g') AS t FROM timesheets)
)
