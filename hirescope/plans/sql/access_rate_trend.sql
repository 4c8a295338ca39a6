WITH yearly AS (
    SELECT code_rome, months_allowed AS duree_mois, type_sortie, annee,
        count(DISTINCT code_departement) AS n_departements,
        sum(taux_acces_emploi * nb_demandeurs) / sum(nb_demandeurs) AS taux
    FROM {{usable_statistics}}
    WHERE nb_demandeurs > 0
    GROUP BY ALL
)
SELECT this.*, earlier.taux AS taux_previous
FROM yearly AS this
LEFT JOIN yearly AS earlier ON earlier.annee = this.annee - 1 AND earlier.code_rome = this.code_rome
    AND earlier.duree_mois IS NOT DISTINCT FROM this.duree_mois
    AND earlier.type_sortie IS NOT DISTINCT FROM this.type_sortie
