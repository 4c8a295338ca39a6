WITH codes AS (FROM {{code_list_scan}} WHERE code IS NOT NULL), grid AS (
    SELECT territory, unnest([
        'H2101', 'H2102', 'H2201', 'H2202', 'H2301', 'H2401', 'H2402', 'H2403', 'H2404', 'H2501',
        'H2502', 'H2503', 'H2601', 'H2602', 'H2701', 'H2801', 'H2901', 'H2902', 'H2903', 'H3101',
        'H3201', 'H3302', 'H3401', 'H3403', 'I1101'
    ]) AS code_rome
    FROM {{statistic_territories}}
)
SELECT code_rome, territory AS code_departement,
    code_rome IN (SELECT code FROM codes WHERE list_name = 'activites')
        AND territory IN (SELECT code FROM codes WHERE list_name = 'territoires') AS listed,
    if(len(territory) = 2, 'DEP', 'REG') AS type_territoire,
    json_merge_patch('{}', json_object(
        'codeTypeTerritoire', type_territoire, 'codeTerritoire', territory,
        'codeTypeActivite', 'ROME', 'codeActivite', code_rome,
        'codeTypePeriode', 'TRIMESTRE', 'codeTypeNomenclature', 'DUREEEMP',
        'listeCodePeriode',
        (SELECT list(DISTINCT code ORDER BY code) FROM codes WHERE list_name = 'periodes'),
        'sansCaracteristiques', false
    ))::VARCHAR AS body
FROM grid
