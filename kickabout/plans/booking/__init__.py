"""Jobs for data loading, booking, archiving and daily reporting."""
