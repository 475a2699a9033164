SELECT 'top_scorers' AS analysis,
       row_number() OVER (ORDER BY total_buts DESC NULLS LAST,
           nomjoueur NULLS FIRST, position NULLS FIRST, nationalite NULLS FIRST, nomequipe NULLS FIRST) AS row_no,
       nomjoueur AS chart_label, CAST(total_buts AS DOUBLE) AS chart_value
FROM ${top_scorers}
UNION ALL
SELECT 'most_decisive_players' AS analysis,
       row_number() OVER (ORDER BY total_decisif DESC NULLS LAST,
           nomjoueur NULLS FIRST, position NULLS FIRST, nationalite NULLS FIRST, nomequipe NULLS FIRST) AS row_no,
       nomjoueur AS chart_label, CAST(total_decisif AS DOUBLE) AS chart_value
FROM ${most_decisive_players}
UNION ALL
SELECT 'most_disciplined_players' AS analysis,
       row_number() OVER (ORDER BY total_cartons NULLS FIRST,
           nomjoueur NULLS FIRST, position NULLS FIRST, nationalite NULLS FIRST, nomequipe NULLS FIRST) AS row_no,
       nomjoueur AS chart_label, CAST(total_cartons AS DOUBLE) AS chart_value
FROM ${most_disciplined_players}
UNION ALL
SELECT 'nationalities_by_team' AS analysis,
       row_number() OVER (ORDER BY nomequipe NULLS FIRST, nombre_joueurs DESC, nationalite NULLS FIRST) AS row_no,
       nationalite AS chart_label, CAST(nombre_joueurs AS DOUBLE) AS chart_value
FROM ${nationalities_by_team}
UNION ALL
SELECT 'team_goals' AS analysis,
       row_number() OVER (ORDER BY buts_marques DESC NULLS LAST, nomequipe NULLS FIRST) AS row_no,
       nomequipe AS chart_label, CAST(buts_marques AS DOUBLE) AS chart_value
FROM ${team_goals}
UNION ALL
SELECT 'team_goal_averages' AS analysis,
       row_number() OVER (ORDER BY moyenne_buts_marques DESC NULLS LAST, nomequipe NULLS FIRST) AS row_no,
       nomequipe AS chart_label, CAST(moyenne_buts_marques AS DOUBLE) AS chart_value
FROM ${team_goal_averages}
UNION ALL
SELECT 'league_standings' AS analysis,
       row_number() OVER (ORDER BY points DESC, nomequipe NULLS FIRST) AS row_no,
       nomequipe AS chart_label, CAST(points AS DOUBLE) AS chart_value
FROM ${league_standings}
UNION ALL
SELECT 'best_defences' AS analysis,
       row_number() OVER (ORDER BY buts_concedes NULLS FIRST, nomequipe NULLS FIRST) AS row_no,
       nomequipe AS chart_label, CAST(buts_concedes AS DOUBLE) AS chart_value
FROM ${best_defences}
UNION ALL
SELECT 'top_scorers_per_team' AS analysis,
       row_number() OVER (ORDER BY nomequipe NULLS FIRST, max_buts DESC, nomjoueur NULLS FIRST) AS row_no,
       nomequipe AS chart_label, CAST(max_buts AS DOUBLE) AS chart_value
FROM ${top_scorers_per_team}
UNION ALL
SELECT 'matches_played' AS analysis,
       row_number() OVER (ORDER BY total_matchs DESC, nomequipe NULLS FIRST) AS row_no,
       nomequipe AS chart_label, CAST(total_matchs AS DOUBLE) AS chart_value
FROM ${matches_played}
