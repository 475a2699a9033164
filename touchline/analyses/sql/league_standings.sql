SELECT nomequipe, victoires, nuls, defaites, 3 * victoires + nuls AS points FROM ${team_totals}
ORDER BY points DESC, nomequipe NULLS FIRST
