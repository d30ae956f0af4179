"""Business compositions: masters, unified billing, enrichment, the star
schema, reports and the warehouse build."""
