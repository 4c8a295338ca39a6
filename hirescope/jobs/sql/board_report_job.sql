SELECT 'preview' AS report, least(count(*), 5) AS n_rows, n_rows AS nb_offres FROM board_offres
UNION ALL
SELECT 'contract_share', count(*), coalesce(sum(nb_offres), 0)::BIGINT FROM {{contract_share}}
UNION ALL
SELECT 'qualification_by_experience', count(*), coalesce(sum(nb_offres), 0)::BIGINT
FROM {{qualification_by_experience}}
UNION ALL
SELECT 'publication_timeline', count(*), coalesce(sum(nb_offres), 0)::BIGINT
FROM {{publication_timeline}}
UNION ALL
SELECT 'salary_histogram', count(*), coalesce(sum(nb_offres), 0)::BIGINT FROM {{salary_histogram}}
