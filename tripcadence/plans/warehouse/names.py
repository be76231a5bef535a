"""Word lists for generating synthetic dimension attributes."""

GIVEN_NAMES = """
    Adriana Alice André Antônio Beatriz Bruno Caio Camila Carlos Cecília Daniel Débora Eduardo Elisa
    Fábio Fernanda Gabriel Giovana Heitor Helena Igor Isabel João Júlia Larissa Leonardo Lúcia Marcelo
    Mariana Natália Otávio Patrícia Paulo Rafael Renata Sérgio Sofia Tiago Valéria Vinícius
""".split()

SURNAMES = """
    Almeida Alves Andrade Araújo Azevedo Barbosa Barros Campos Cardoso Carvalho Castro Conceição Correia
    Costa Dias Duarte Farias Fernandes Ferreira Freitas Gomes Gonçalves Lima Lopes Machado Martins Melo
    Monteiro Moraes Nascimento Nogueira Oliveira Pereira Ribeiro Rocha Santos Silva Souza Teixeira Vieira
""".split()

STREET_TYPES = (
    "Alameda",
    "Avenida",
    "Estrada",
    "Largo",
    "Praça",
    "Rodovia",
    "Rua",
    "Travessa",
)

# Reserved domains, so that a synthetic address can never reach a real mailbox.
EMAIL_DOMAINS = (
    "correio.example",
    "envio.example",
    "mensagem.example",
    "postal.example",
    "webmail.example",
)

GENDERS = ("M", "F", "Outro")

# The first and second words of a generated carrier name.
CARRIER_FIRST_WORDS = (
    "Express",
    "Rapid",
    "Fly",
    "Transit",
    "Go",
    "Line",
    "Track",
    "Horizon",
    "Atlas",
    "Nova",
)
CARRIER_SECOND_WORDS = (
    "Brasil",
    "Rio",
    "Sol",
    "Verde",
    "Azul",
    "Amazônia",
    "Tropic",
    "Samba",
    "Leste",
    "Norte",
)
