-- The ids are these if all payloads arrive in one micro-batch. Otherwise they follow the order of arrival.
{{load_catalog}}
