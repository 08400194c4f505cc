"""Imputation models that suggest missing values for staged rows."""
