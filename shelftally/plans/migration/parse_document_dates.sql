SELECT line_no, date, form FROM {{cleaned_values}} WHERE stage = 'document'
