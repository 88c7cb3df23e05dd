-- Per generation: issued loans, issued loans seen in the panel, panel loans never issued.
WITH ik AS (SELECT DISTINCT generation, agr_cred_id FROM issues WHERE agr_cred_id IS NOT NULL AND generation IS NOT NULL),
pk AS (SELECT DISTINCT generation, agr_cred_id FROM portfolio WHERE agr_cred_id IS NOT NULL AND generation IS NOT NULL),
g AS (SELECT generation FROM issues WHERE generation IS NOT NULL UNION SELECT generation FROM portfolio WHERE generation IS NOT NULL)
SELECT g.generation,
  (SELECT count(*) FROM ik WHERE ik.generation = g.generation)::BIGINT AS issued,
  (SELECT count(*) FROM ik WHERE ik.generation = g.generation
     AND EXISTS (SELECT 1 FROM portfolio p WHERE p.agr_cred_id = ik.agr_cred_id))::BIGINT AS in_panel,
  (SELECT count(*) FROM pk WHERE pk.generation = g.generation
     AND NOT EXISTS (SELECT 1 FROM issues i WHERE i.agr_cred_id = pk.agr_cred_id))::BIGINT AS panel_only
FROM g
