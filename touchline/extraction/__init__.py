"""Extract links, table cells, squads and fixture lists from a table of fetched pages."""
