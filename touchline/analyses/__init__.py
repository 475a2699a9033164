"""The ten dashboard analyses and additional team, match and player reports."""
