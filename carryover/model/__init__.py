"""Pipeline steps that build each table of the normalised model from staging."""
