SELECT *, sales_amount * quantity AS revenue FROM ${cast_measures}
