SELECT note_date, summary, false AS is_new FROM insight_notes WHERE note_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY note_date ORDER BY created_at DESC) = 1
UNION ALL SELECT note_date, summary, true FROM {{insight_backfill}} b
