-- Issued term loans (РК) per issue month, as a count.
SELECT strftime(CAST(try_strptime(generation, '%Y-%m-%d') AS DATE), '%Y-%m-%d 00:00:00') AS generation,
       count(agr_cred_id)::DOUBLE AS value
FROM issues WHERE generation >= '2011-01-01' AND cred_type = 'РК'
GROUP BY issues.generation
