-- with: spend_cells
SELECT channel, spend_date, spend_amount FROM spend_cells
