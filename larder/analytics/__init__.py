"""Graph analytics. Each analysis accepts a stored graph or one derived directly from exports."""
