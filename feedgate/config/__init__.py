"""Configuration models and YAML I/O for rules, schemas, table settings and connections."""
