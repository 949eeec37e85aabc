"""Stadium pricing and utilization reports."""
