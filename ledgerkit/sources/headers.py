"""Header vocabularies of the billing exports.

Card statements carry English headers; hotel invoice and hotel expense
exports and the wide card export carry German ones. Each line table stores a
file's cells under fixed column names, listed here with the raw header that
fills each column.
"""

from __future__ import annotations

# Hotel invoice export: raw German header -> English name (12 entries).
HOTEL_INVOICE_HEADERS = {
    "Rechnungsnummer": "Invoice Number",
    "Rechnungsdatum": "Invoice Date",
    "Positionsnummer": "Position Number",
    "Name": "Name",
    "Leistungsbeschreibung1": "Service Description 1",
    "Kostenstelle": "Cost Center",
    "Projektnummer": "Project Number",
    "Netto(AbrW)": "Net (Billing Currency)",
    "MwSt(AbrW)": "VAT (Billing Currency)",
    "Brutto(AW)": "Gross (Billing Currency)",
    "MwSt-Satz(%)": "VAT Rate (%)",
    "Bruttobetrag": "Gross Amount",
}

# Hotel expense export: the invoice map plus seven receipt headers (19 entries).
HOTEL_EXPENSE_HEADERS = {
    **HOTEL_INVOICE_HEADERS,
    "Beleg": "Receipt",
    "Zahlbelege": "Payment Receipts",
    "Leistungscode": "Service Code",
    "Belegdatum": "Receipt Date",
    "Netto(VerkW)": "Net (Sales Currency)",
    "MwSt(VerkW)": "VAT (Sales Currency)",
    "Brutto(VW)": "Gross (Sales Currency)",
}

# Wide card export used by the feed cleaner: the expense map plus 43 more (62 entries).
EXPORT_HEADERS = {
    **HOTEL_EXPENSE_HEADERS,
    "Kartennummer": "Card Number",
    "Karteninhaber-Name": "Cardholder Name",
    "Karteninhaber-Stadt": "Cardholder City",
    "Leistungsart": "Service Type",
    "Dokumentennummer": "Document Number",
    "Routing": "Routing",
    "Leistungserbringer": "Service Provider",
    "Verkaufsdatum": "Sale Date",
    "Reisedatum": "Travel Date",
    "Klasse": "Class",
    "Airline Code": "Airline Code",
    "AirlineCode": "Airline Code",
    "Verkaufswährung": "Sales Currency",
    "Abrechnungswährung": "Billing Currency",
    "Details": "Details",
    "Personal-ID": "Personal ID",
    "Dienststelle": "Department",
    "Abrechnungseinheit": "Billing Unit",
    "Internes Konto": "Internal Account",
    "Bearbeitungsdatum": "Processing Date",
    "Auftragsnummer": "Order Number",
    "Aktionsnummer": "Action Number",
    "Reiseziel": "Destination",
    "Kundenreferenz": "Customer Reference",
    "Nullrechnungsnummer": "Zero Invoice Number",
    "IATA-Nummer": "IATA Number",
    "Geb.-Zeichen": "Fee Mark",
    "DOM-Kennzeichen": "DOM Mark",
    "Fälligkeitstag": "Due Date",
    "Zusatzversicherung": "Additional Insurance",
    "Leistungsbeschreibung2": "Service Description 2",
    "Leistungsbeschreibung3": "Service Description 3",
    "Gebühren": "Fees",
    "A.I.D.A Nummer": "A.I.D.A Number",
    "MwSt-Typ": "VAT Type",
    "Umsatzsteuernummer": "Sales Tax Number",
    "Leistungserbringer-Adresse": "Service Provider Address",
    "Abrechnungsmodell": "Billing Model",
    "Steuerverfahren": "Tax Procedure",
    "Hotel-Land": "Hotel Country",
    "Original-Hotel-Invoice-URLs": "Original Hotel Invoice URLs",
    "Abrechnungsschritt": "Billing Step",
    "Bezahlart": "Payment Method",
}

# Card statement: raw header -> line-table column, in line-table order.
CARD_COLUMNS = {
    "Invoice No": "invoice_no",
    "Invoice Date": "invoice_date",
    "Item No": "item_no",
    "Gross Amount": "gross_amount",
    "Gross Amount (BC)": "gross_amount_bc",
    "Net Amount (SC)": "net_amount_sc",
    "Tax(SC)": "tax_sc",
    "VAT Rate": "vat_rate",
    "Type": "type",
    "Service line2": "service_line2",
    "Project No": "project_no",
    "Action No": "action_no",
    "Order No": "order_no",
    "Cost Centre": "cost_centre",
    "Name": "name",
    "Travel Date": "travel_date",
    "Routing": "routing",
    "Place": "place",
    "Sales Date": "sales_date",
    "Cardholder": "cardholder",
    "Account No": "account_no",
    "Merchant": "merchant",
}

# Hotel invoice export: raw header -> line-table column, in line-table order.
HOTEL_INVOICE_COLUMNS = {
    "Rechnungsnummer": "invoice_number",
    "Rechnungsdatum": "invoice_date",
    "Positionsnummer": "position_number",
    "Name": "name",
    "Leistungsbeschreibung1": "service_description_1",
    "Kostenstelle": "cost_center",
    "Projektnummer": "project_number",
    "Netto(AbrW)": "net_bc",
    "MwSt(AbrW)": "vat_bc",
    "Brutto(AW)": "gross_bc",
    "MwSt-Satz(%)": "vat_rate",
    "Bruttobetrag": "gross_amount",
}

# Hotel expense export: raw header -> line-table column, in line-table order.
HOTEL_EXPENSE_COLUMNS = {
    "Rechnungsnummer": "invoice_number",
    "Beleg": "receipt",
    "Zahlbelege": "payment_receipts",
    "Leistungscode": "service_code",
    "Belegdatum": "receipt_date",
    "Rechnungsdatum": "invoice_date",
    "Positionsnummer": "position_number",
    "Name": "name",
    "Leistungsbeschreibung1": "service_description_1",
    "Kostenstelle": "cost_center",
    "Projektnummer": "project_number",
    "Netto(AbrW)": "net_bc",
    "MwSt(AbrW)": "vat_bc",
    "Brutto(AW)": "gross_bc",
    "Netto(VerkW)": "net_sc",
    "MwSt(VerkW)": "vat_sc",
    "Brutto(VW)": "gross_sc",
    "MwSt-Satz(%)": "vat_rate",
    "Bruttobetrag": "gross_amount",
}

# Wide card export: raw German header -> the card column that it fills.
CARD_EXPORT_COLUMNS = {
    "Rechnungsnummer": "invoice_no",
    "Rechnungsdatum": "invoice_date",
    "Dokumentennummer": "item_no",
    "Brutto(AW)": "gross_amount",
    "Netto(AbrW)": "net_amount_sc",
    "MwSt(AbrW)": "tax_sc",
    "MwSt-Satz(%)": "vat_rate",
    "Leistungsart": "type",
    "Leistungsbeschreibung2": "service_line2",
    "Projektnummer": "project_no",
    "Aktionsnummer": "action_no",
    "Kostenstelle": "cost_centre",
    "Karteninhaber-Name": "name",
    "Reisedatum": "travel_date",
    "Routing": "routing",
}

LINE_COLUMNS = {
    "card": CARD_COLUMNS,
    "hotel_invoice": HOTEL_INVOICE_COLUMNS,
    "hotel_expense": HOTEL_EXPENSE_COLUMNS,
}

LINE_TABLES = {
    "card": "card_lines",
    "hotel_invoice": "hotel_invoice_lines",
    "hotel_expense": "hotel_expense_lines",
}

# Raw headers each journal needs in its files.
REQUIRED_HEADERS = {
    "card": [
        "Invoice No", "Invoice Date", "Item No", "Gross Amount", "Net Amount (SC)",
        "Tax(SC)", "VAT Rate", "Type", "Service line2", "Project No", "Action No",
        "Cost Centre", "Name", "Travel Date", "Routing",
    ],
    "hotel_invoice": [
        "Rechnungsnummer", "Rechnungsdatum", "Kostenstelle", "Netto(AbrW)",
        "MwSt(AbrW)", "Brutto(AW)",
    ],
    "hotel_expense": [
        "Rechnungsnummer", "Beleg", "Belegdatum", "Zahlbelege", "Leistungscode",
        "Kostenstelle", "Netto(AbrW)", "MwSt(AbrW)", "Brutto(AW)",
    ],
}

# Raw headers that the card journal needs of the wide card export.
CARD_EXPORT_REQUIRED = [
    "Rechnungsnummer", "Rechnungsdatum", "Dokumentennummer", "Brutto(AW)", "Netto(AbrW)", "MwSt(AbrW)",
]

# What tells an upload's layout by its header: the first whose names are all listed.
LAYOUT_SIGNS = {
    "card": REQUIRED_HEADERS["card"],
    "card_export": CARD_EXPORT_REQUIRED,
    "hotel_expense": REQUIRED_HEADERS["hotel_expense"],
    "hotel_invoice": REQUIRED_HEADERS["hotel_invoice"],
}

# Header translation map per feed of uploaded files.
TRANSLATION_MAPS = {
    "hotel_invoice": HOTEL_INVOICE_HEADERS,
    "hotel_expense": HOTEL_EXPENSE_HEADERS,
    "card_export": EXPORT_HEADERS,
}

# Case-sensitive substring renames of card headers, applied in this order.
CARD_HEADER_RENAMES = (("Order No", "Activity Code"), ("Action No", "Account Code"))
