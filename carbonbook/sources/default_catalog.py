"""The default indicator catalog.

These are the standard carbon-pool collections, flux indicators, flux collections, stock changes and
pool indicators of forest-carbon reporting, in the JSON shape that ``read_catalog`` accepts for a
custom catalog. Entry order is significant: it fixes the ids that the star reports carry.
"""

# Pool collections: collection name -> exact pool names.
POOL_COLLECTIONS = {
    "All biomass": [
        "SoftwoodMerch", "SoftwoodFoliage", "SoftwoodOther", "SoftwoodCoarseRoots",
        "SoftwoodFineRoots", "HardwoodMerch", "HardwoodFoliage", "HardwoodOther",
        "HardwoodCoarseRoots", "HardwoodFineRoots", "AboveGroundVeryFastSoil",
        "BelowGroundVeryFastSoil", "AboveGroundFastSoil", "BelowGroundFastSoil",
        "MediumSoil", "AboveGroundSlowSoil", "BelowGroundSlowSoil", "SoftwoodStemSnag",
        "SoftwoodBranchSnag", "HardwoodStemSnag", "HardwoodBranchSnag"],
    "CO2": ["CO2"],
    "CH4": ["CH4"],
    "CO": ["CO"],
    "Gases": ["CO2", "CH4", "CO"],
    "Live biomass": [
        "SoftwoodMerch", "SoftwoodFoliage", "SoftwoodOther", "SoftwoodCoarseRoots",
        "SoftwoodFineRoots", "HardwoodMerch", "HardwoodFoliage", "HardwoodOther",
        "HardwoodCoarseRoots", "HardwoodFineRoots"],
    "DOM": [
        "AboveGroundVeryFastSoil", "BelowGroundVeryFastSoil", "AboveGroundFastSoil",
        "BelowGroundFastSoil", "MediumSoil", "AboveGroundSlowSoil", "BelowGroundSlowSoil",
        "SoftwoodStemSnag", "SoftwoodBranchSnag", "HardwoodStemSnag", "HardwoodBranchSnag"],
    "Litterfall inputs": [
        "SoftwoodFoliage", "SoftwoodFineRoots", "SoftwoodCoarseRoots", "HardwoodFoliage",
        "HardwoodFineRoots", "HardwoodCoarseRoots"],
    "Litterfall pools": [
        "AboveGroundVeryFastSoil", "BelowGroundVeryFastSoil", "AboveGroundFastSoil",
        "BelowGroundFastSoil"],
    "Mortality inputs": ["SoftwoodMerch", "SoftwoodOther", "HardwoodMerch", "HardwoodOther"],
    "Mortality pools": [
        "AboveGroundFastSoil", "BelowGroundFastSoil", "MediumSoil", "AboveGroundSlowSoil",
        "BelowGroundSlowSoil", "SoftwoodStemSnag", "SoftwoodBranchSnag", "HardwoodStemSnag",
        "HardwoodBranchSnag"],
    "Soil": ["BelowGroundVeryFastSoil", "BelowGroundSlowSoil"],
    "Litter": ["AboveGroundVeryFastSoil", "AboveGroundFastSoil", "AboveGroundSlowSoil"],
    "Deadwood": [
        "BelowGroundFastSoil", "MediumSoil", "SoftwoodStemSnag", "SoftwoodBranchSnag",
        "HardwoodStemSnag", "HardwoodBranchSnag"],
    "DissolvedOrganicCarbon": ["DissolvedOrganicCarbon"],
    "Softwood biomass": [
        "SoftwoodMerch", "SoftwoodFoliage", "SoftwoodOther", "SoftwoodCoarseRoots",
        "SoftwoodFineRoots"],
    "Hardwood biomass": [
        "HardwoodMerch", "HardwoodFoliage", "HardwoodOther", "HardwoodCoarseRoots",
        "HardwoodFineRoots"],
    "Snags": ["SoftwoodStemSnag", "SoftwoodBranchSnag", "HardwoodStemSnag", "HardwoodBranchSnag"],
    "Merch": ["SoftwoodMerch", "HardwoodMerch"],
    "SWMerch": ["SoftwoodMerch"],
    "HWMerch": ["HardwoodMerch"],
    "Stem snag": ["SoftwoodStemSnag", "HardwoodStemSnag"],
    "Foliage": ["SoftwoodFoliage", "HardwoodFoliage"],
    "VFastAG": ["AboveGroundVeryFastSoil"],
    "Other": ["SoftwoodOther", "HardwoodOther"],
    "Other litter": ["AboveGroundFastSoil", "BelowGroundFastSoil", "SoftwoodBranchSnag",
                     "HardwoodBranchSnag"],
    "Coarse roots": ["SoftwoodCoarseRoots", "HardwoodCoarseRoots"],
    "Fast soil": ["AboveGroundFastSoil", "BelowGroundFastSoil"],
    "Fine roots": ["SoftwoodFineRoots", "HardwoodFineRoots"],
    "Very fast soil": ["AboveGroundVeryFastSoil", "BelowGroundVeryFastSoil"],
    "VFastBG": ["BelowGroundVeryFastSoil"],
    "FastAG": ["AboveGroundFastSoil"],
    "FastBG": ["BelowGroundFastSoil"],
    "Medium": ["MediumSoil"],
    "SlowAG": ["AboveGroundSlowSoil"],
    "SlowBG": ["BelowGroundSlowSoil"],
    "SWStemSnag": ["SoftwoodStemSnag"],
    "SWBranchSnag": ["SoftwoodBranchSnag"],
    "HWStemSnag": ["HardwoodStemSnag"],
    "HWBranchSnag": ["HardwoodBranchSnag"],
    "Aboveground live biomass": [
        "SoftwoodMerch", "SoftwoodFoliage", "SoftwoodOther",
        "HardwoodMerch", "HardwoodFoliage", "HardwoodOther"],
    "Merch/Other": ["SoftwoodMerch", "SoftwoodOther", "HardwoodMerch", "HardwoodOther"],
    "Belowground live biomass": [
        "SoftwoodCoarseRoots", "SoftwoodFineRoots", "HardwoodCoarseRoots", "HardwoodFineRoots"],
    "Atmosphere": ["Atmosphere"],
    "Products": ["Products"],
    "BlackCarbon": ["BlackCarbon"],
    "Peat": ["Peat"],
    "Fine litter": [
        "AboveGroundFastSoil", "BelowGroundFastSoil",
        "AboveGroundVeryFastSoil", "BelowGroundVeryFastSoil"],
    "Merch litter": ["MediumSoil", "AboveGroundSlowSoil", "SoftwoodStemSnag", "HardwoodStemSnag"],
}

# Flux indicators: name -> (cause, source pool collection, sink pool collection).
FLUX_INDICATORS = [
    ("CO2Production", "Disturbance", "All biomass", "CO2"),
    ("CH4Production", "Disturbance", "All biomass", "CH4"),
    ("COProduction", "Disturbance", "All biomass", "CO"),
    ("BioCO2Emission", "Combined", "Live biomass", "CO2"),
    ("BioCH4Emission", "Combined", "Live biomass", "CH4"),
    ("BioCOEmission", "Combined", "Live biomass", "CO"),
    ("DOMCO2Emission", "Combined", "DOM", "CO2"),
    ("DOMCH4Emission", "Combined", "DOM", "CH4"),
    ("DOMCOEmission", "Combined", "DOM", "CO"),
    ("DOMCO2Emission - Disturbance", "Disturbance", "DOM", "CO2"),
    ("DOMCH4Emission - Disturbance", "Disturbance", "DOM", "CH4"),
    ("DOMCOEmission - Disturbance", "Disturbance", "DOM", "CO"),
    ("DOMCO2Emission - Annual Process", "Annual Process", "DOM", "CO2"),
    ("DOMCH4Emission - Annual Process", "Annual Process", "DOM", "CH4"),
    ("DOMCOEmission - Annual Process", "Annual Process", "DOM", "CO"),
    ("SoftProduction", "Disturbance", "Softwood biomass", "Products"),
    ("HardProduction", "Disturbance", "Hardwood biomass", "Products"),
    ("DOMProduction", "Disturbance", "DOM", "Products"),
    ("BiomassToDOM", "Combined", "Live biomass", "DOM"),
    ("Litterfall - Annual Process", "Annual Process", "Litterfall inputs", "Litterfall pools"),
    ("Mortality - Annual Process", "Annual Process", "Mortality inputs", "Mortality pools"),
    ("Litterfall - Combined", "Combined", "Litterfall inputs", "Litterfall pools"),
    ("Mortality - Combined", "Combined", "Mortality inputs", "Mortality pools"),
    ("MerchLitterInput", "Combined", "Merch", "Merch litter"),
    ("FolLitterInput", "Combined", "Foliage", "Very fast soil"),
    ("OthLitterInput", "Combined", "Other", "Other litter"),
    ("CoarseLitterInput", "Combined", "Coarse roots", "Fast soil"),
    ("FineLitterInput", "Combined", "Fine roots", "Fine litter"),
    ("VFastAGToAir", "Combined", "VFastAG", "Gases"),
    ("VFastBGToAir", "Combined", "VFastBG", "Gases"),
    ("FastAGToAir", "Combined", "FastAG", "Gases"),
    ("FastBGToAir", "Combined", "FastBG", "Gases"),
    ("MediumToAir", "Combined", "Medium", "Gases"),
    ("SlowAGToAir", "Combined", "SlowAG", "Gases"),
    ("SlowBGToAir", "Combined", "SlowBG", "Gases"),
    ("SWStemSnagToAir", "Combined", "SWStemSnag", "Gases"),
    ("SWBranchSnagToAir", "Combined", "SWBranchSnag", "Gases"),
    ("HWStemSnagToAir", "Combined", "HWStemSnag", "Gases"),
    ("HWBranchSnagToAir", "Combined", "HWBranchSnag", "Gases"),
    ("MerchToAir", "Disturbance", "Merch", "Gases"),
    ("FolToAir", "Disturbance", "Foliage", "Gases"),
    ("OthToAir", "Disturbance", "Other", "Gases"),
    ("CoarseToAir", "Disturbance", "Coarse roots", "Gases"),
    ("FineToAir", "Disturbance", "Fine roots", "Gases"),
    ("BlackCarbonToAir", "Combined", "BlackCarbon", "Gases"),
    ("PeatToAir", "Combined", "Peat", "Gases"),
    ("GrossGrowth_AG", "Annual Process", "Atmosphere", "Aboveground live biomass"),
    ("GrossGrowth_BG", "Annual Process", "Atmosphere", "Belowground live biomass"),
    ("MerchSnagInput", "Disturbance", "Merch", "Stem snag"),
    ("SnagToProducts", "Disturbance", "Stem snag", "Products"),
]

# Flux collections: collection name -> member flux indicators.
FLUX_COLLECTIONS = {
    "Litterfall - Annual Process": ["Litterfall - Annual Process"],
    "Mortality - Annual Process": ["Mortality - Annual Process"],
    "Litterfall - Combined": ["Litterfall - Combined"],
    "Mortality - Combined": ["Mortality - Combined"],
    "Gross Growth": ["GrossGrowth_AG", "GrossGrowth_BG"],
    "Ecosystem Removals": [
        "BioCO2Emission", "BioCH4Emission", "BioCOEmission", "DOMCO2Emission", "DOMCH4Emission",
        "DOMCOEmission", "SoftProduction", "HardProduction", "DOMProduction"],
    "Biomass Removals": [
        "BioCO2Emission", "BioCH4Emission", "BioCOEmission", "SoftProduction", "HardProduction",
        "BiomassToDOM"],
    "DOM Removals": ["DOMCO2Emission", "DOMCH4Emission", "DOMCOEmission", "DOMProduction"],
    "DOM Emissions": ["DOMCO2Emission", "DOMCH4Emission", "DOMCOEmission"],
    "DOM Emissions - Annual Process": [
        "DOMCO2Emission - Annual Process", "DOMCH4Emission - Annual Process",
        "DOMCOEmission - Annual Process"],
    "DOM Emissions - Disturbance": [
        "DOMCO2Emission - Disturbance", "DOMCH4Emission - Disturbance",
        "DOMCOEmission - Disturbance"],
    "BiomassToDOM": ["BiomassToDOM"],
    "Decomposition Releases": [
        "DOMCO2Emission - Annual Process", "DOMCH4Emission - Annual Process",
        "DOMCOEmission - Annual Process"],
    "All Production": ["SoftProduction", "HardProduction", "DOMProduction"],
    "Live Production": ["SoftProduction", "HardProduction"],
    "DOMProduction": ["DOMProduction"],
    "SoftProduction": ["SoftProduction"],
    "HardProduction": ["HardProduction"],
    "Disturbance Emissions and DOM Annual Process Emissions": [
        "SoftProduction", "HardProduction", "DOMProduction", "DOMCO2Emission", "DOMCH4Emission",
        "DOMCOEmission", "BioCO2Emission", "BioCH4Emission", "BioCOEmission"],
    "Deadwood to Air": [
        "FastAGToAir", "FastBGToAir", "MediumToAir", "SWStemSnagToAir", "SWBranchSnagToAir",
        "HWStemSnagToAir", "HWBranchSnagToAir"],
    "Litter to Air": ["VFastAGToAir", "SlowAGToAir"],
    "Soil to Air": ["VFastBGToAir", "SlowBGToAir", "BlackCarbonToAir"],
    "All Emissions": [
        "BioCO2Emission", "BioCH4Emission", "BioCOEmission", "DOMCO2Emission",
        "DOMCH4Emission", "DOMCOEmission"],
    "Biomass Emissions": ["BioCO2Emission", "BioCH4Emission", "BioCOEmission"],
    "CO2 Emissions": ["BioCO2Emission", "DOMCO2Emission"],
    "CO Emissions": ["BioCOEmission", "DOMCOEmission"],
    "CH4 Emissions": ["BioCH4Emission", "DOMCH4Emission"],
    "Annual Mortality": ["Mortality - Annual Process"],
    "Annual Litterfall": ["Litterfall - Annual Process"],
}

# Stock changes: name -> {"+": collections added, "-": collections subtracted}.
STOCK_CHANGES = {
    "Delta Total Ecosystem": {"+": ["Gross Growth"], "-": ["Ecosystem Removals"]},
    "Delta Total Biomass": {"+": ["Gross Growth"], "-": ["Biomass Removals"]},
    "Delta Total DOM": {"+": ["BiomassToDOM"], "-": ["DOM Removals"]},
    "NPP": {"+": ["Gross Growth"]},
    "NEP": {"+": ["Gross Growth"], "-": ["DOM Emissions - Annual Process"]},
    "NBP": {"+": ["Gross Growth"], "-": ["Disturbance Emissions and DOM Annual Process Emissions"]},
    "Total Detrital Transfers": {"+": ["BiomassToDOM"]},
    "Annual Litterfall": {"+": ["Litterfall - Annual Process"]},
    "Annual Mortality": {"+": ["Mortality - Annual Process"]},
    "Total Litterfall": {"+": ["Litterfall - Combined"]},
    "Total Mortality": {"+": ["Mortality - Combined"]},
    "Decomposition Releases": {"+": ["Decomposition Releases"]},
    "Total Harvest (Biomass + Snags)": {"+": ["All Production"]},
    "Total Harvest (Biomass)": {"+": ["Live Production"]},
    "Total Harvest (Snags)": {"+": ["DOMProduction"]},
    "Softwood Harvest (Biomass)": {"+": ["SoftProduction"]},
    "Hardwood Harvest (Biomass)": {"+": ["HardProduction"]},
    "Deadwood to Atmosphere": {"+": ["Deadwood to Air"]},
    "Soil to Atmosphere": {"+": ["Soil to Air"]},
    "Total Emissions": {"+": ["All Emissions"]},
    "Total Biomass Emissions": {"+": ["Biomass Emissions"]},
    "Total DOM Emissions": {"+": ["DOM Emissions"]},
    "Total CO2 Emissions": {"+": ["CO2 Emissions"]},
    "Total CO Emissions": {"+": ["CO Emissions"]},
    "Total CH4 Emissions": {"+": ["CH4 Emissions"]},
    "Disturbance Losses": {"+": ["Biomass Emissions", "DOM Emissions - Disturbance",
                                 "All Production"]},
    "Rh": {"+": ["DOM Emissions - Annual Process"]},
}

# Pool indicators: name -> pool collection.
POOL_INDICATORS = {
    "Total Ecosystem": "All biomass",
    "Total Biomass": "Live biomass",
    "Merch/Other": "Merch/Other",
    "Aboveground Biomass": "Aboveground live biomass",
    "Belowground Biomass": "Belowground live biomass",
    "Deadwood": "Deadwood",
    "Litter": "Litter",
    "Soil Carbon": "Soil",
    "Dissolved Organic Carbon": "DissolvedOrganicCarbon",
    "Total Snag Biomass": "Snags",
}


def default_catalog_dict() -> dict:
    """The default catalog in the JSON shape of a catalog file."""
    return {
        "pool_collections": {k: list(v) for k, v in POOL_COLLECTIONS.items()},
        "fluxes": {name: {"source": cause, "from": src, "to": dst}
                   for name, cause, src, dst in FLUX_INDICATORS},
        "flux_collections": {k: list(v) for k, v in FLUX_COLLECTIONS.items()},
        "stock_changes": {k: {s: list(m) for s, m in v.items()} for k, v in STOCK_CHANGES.items()},
        "pool_indicators": dict(POOL_INDICATORS),
    }
