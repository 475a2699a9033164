SELECT nomequipe,
       unnest(['moyenne_buts_marques', 'moyenne_buts_concedes']) AS series,
       unnest([moyenne_buts_marques, moyenne_buts_concedes]) AS chart_value
FROM ${team_totals}
