('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}')
