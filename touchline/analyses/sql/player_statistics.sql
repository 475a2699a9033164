SELECT j.idjoueur, nomjoueur, position, nationalite, e.idequipe, nomequipe, buts, cartonsjaunes, cartonsrouges,
       CAST(buts AS BIGINT) + passesdecisives AS decisif, CAST(cartonsjaunes AS BIGINT) + cartonsrouges AS cartons
FROM statistiquejoueur s
JOIN joueur j USING (idjoueur)
JOIN equipe e ON e.idequipe = j.id_equipe
