"""Column expressions: the validation rules and the measures reports share."""
