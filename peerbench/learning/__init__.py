"""Machine learning models. Their outputs are advisory and never feed the mart or the crosswalk."""
