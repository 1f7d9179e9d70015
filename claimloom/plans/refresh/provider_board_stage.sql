SELECT * FROM ${provider_lookup}
