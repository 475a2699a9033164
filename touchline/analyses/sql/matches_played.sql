SELECT nomequipe, total_matchs FROM ${team_totals}
ORDER BY total_matchs DESC, nomequipe NULLS FIRST
