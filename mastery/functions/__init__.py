"""Column expressions: mastery measures and text helpers."""
