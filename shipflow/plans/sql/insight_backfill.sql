WITH c AS (SELECT * FROM {{insight_context}} x)
SELECT ship_date AS note_date, context AS summary FROM c
WHERE ship_date NOT IN (SELECT note_date FROM insight_notes WHERE note_date IS NOT NULL)
