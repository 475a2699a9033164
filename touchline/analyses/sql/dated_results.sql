SELECT r.*, date_match, CASE resultat WHEN 'Victoire' THEN 3 WHEN 'Nul' THEN 1 ELSE 0 END AS earned
FROM resultatmatch r JOIN rencontre ON idmatch_ = idmatch
WHERE idequipe IS NOT NULL AND date_match IS NOT NULL
