"""Jobs for player profiles, participation frequency and co-participation."""
