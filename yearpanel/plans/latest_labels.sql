SELECT key, label FROM typed_cases
QUALIFY row_number() OVER (PARTITION BY key ORDER BY year DESC, label DESC NULLS LAST) = 1
